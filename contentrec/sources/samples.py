"""Read and parse training sample lines: ``request id <tab> label <tab> name:value <tab> ...``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.fields import is_finite, parse_name_value_pairs, strip
from contentrec.functions.lists import empty_if_null, expand_struct
from contentrec.sources import files, schemas
from contentrec.sources.feeds import filter_accepted
from contentrec.sources.tables import date_from_file_path, read_input, spread

_PADDING_PATTERN = r"[ \n\r\f\x0B]*+"


def read_sample_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read sample lines from a Parquet table, or from text files in ``yyyy-MM-dd`` or ``dt=yyyy-MM-dd`` directories.

    A text line's id is a hash of its date, content and index among duplicate lines, so downsampling selects
    the same samples regardless of line order or how the lines are distributed across files.
    """
    if files.file_format(spark, location) == "parquet":
        return spread(read_input(spark, location, schemas.SAMPLE_LINES), "sample_id")
    missing_date_error = F.raise_error(
        F.concat(F.lit("sample lines outside a day's folder: "), "_metadata.file_path")
    )
    lines = spark.read.text(location, recursiveFileLookup=True)
    line_counts = lines.groupBy(
        F.coalesce(date_from_file_path(), missing_date_error).alias("dt"),
        lines.value.alias("raw_line"),
    ).count()
    occurrences = line_counts.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), "count"))
    )
    return occurrences.select(
        F.xxhash64("dt", "raw_line", "copy").alias("sample_id"), "dt", "raw_line"
    )


def parse_samples(lines: DataFrame) -> DataFrame:
    """Parse sample lines into ``request_id``, ``label`` and ``features``, setting ``reject_reason`` on invalid lines.

    Each feature is ``(feature_name, feature_value, value_text)``; ``value_text`` lets the encoder output
    the value verbatim. A single malformed feature rejects the whole line.
    """
    request_id, label, raw_features = (F.get("fields", i) for i in range(3))
    names, value_texts = parse_name_value_pairs(
        raw_features, r"\t", _PADDING_PATTERN, _PADDING_PATTERN
    )
    sample_struct = F.struct(
        request_id.alias("request_id"),
        label.alias("label"),
        names.alias("feature_name"),
        value_texts.alias("value_text"),
        F.array_size(F.split(raw_features, "\t")).alias("item_count"),
    )
    parsed_df = (
        lines.withColumn("fields", F.split(strip("raw_line"), "\t", 3))
        .select(*lines.columns, expand_struct(sample_struct))
        .select(
            "*",
            expand_struct(
                F.struct(
                    F.col("value_text").cast("array<double>").alias("feature_value")
                )
            ),
        )
    )
    has_valid_features = F.array_size("feature_name") == F.col("item_count")
    has_valid_features &= is_finite(F.array_min("feature_value")) & is_finite(
        F.array_max("feature_value")
    )
    reason = F.when(F.isnull("label"), "too_few_fields").when(
        ~has_valid_features, "bad_feature"
    )
    features = F.arrays_zip("feature_name", "feature_value", "value_text")
    return parsed_df.select(
        *lines.columns,
        reason.alias("reject_reason"),
        *(
            F.when(reason.isNull(), F.col(name)).alias(name)
            for name in ("request_id", "label")
        ),
        empty_if_null(F.when(reason.isNull(), features)).alias("features"),
    )


def read_samples(
    spark: SparkSession, location: str, only: Column | None = None
) -> DataFrame:
    """Read valid samples with columns ``sample_id``, ``dt``, ``request_id``, ``label`` and ``features``.

    ``only`` is a filter predicate on ``sample_id``, ``dt`` and ``label``, applied before features are parsed.
    """
    lines = read_sample_lines(spark, location)
    if only is not None:
        lines = (
            lines.withColumn("label", F.get(F.split(strip("raw_line"), "\t", 3), 1))
            .filter(only)
            .drop("label")
        )
    return filter_accepted(parse_samples(lines)).drop("raw_line")
