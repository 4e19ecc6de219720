"""Readers and parsers for the two article feeds: crawl records and partner lines.

Neither parser drops rows. Invalid rows are flagged with a ``reject_reason`` instead.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from contentrec.functions.fields import ASCII_WHITESPACE, split_tsv_line
from contentrec.functions.lists import join_non_null, empty_if_null, expand_struct
from contentrec.functions.text import strip_html
from contentrec.functions.times import from_epoch_seconds
from contentrec.sources import files, schemas
from contentrec.sources.lines import read_lines
from contentrec.sources.tables import create_empty_df, spread

# Decodes a binary payload into a ``schemas.CRAWL_PAYLOAD`` struct, or null on failure.
Decoder = Callable[[Column], Column]

_BASE64_PATTERN = r"\A[A-Za-z0-9+/]*+={0,2}\z"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_base64_payload(payload: Column) -> Column:
    """Decode a payload to bytes, returning null unless it is strictly valid base64."""
    is_base64 = (F.octet_length(payload) % 4 == 0) & payload.rlike(_BASE64_PATTERN)
    return F.when(is_base64, F.try_to_binary(payload, F.lit("base64")))


def json_payload(content: Column) -> Column:
    """Parse a UTF-8 encoded JSON object into a payload struct, returning null for any other input."""
    # from_json returns partial results for truncated objects and ignores trailing text after complete ones.
    # Append a sentinel field, which is parsed only if the payload is exactly one JSON value.
    wrapped = F.concat(
        F.lit('{"page":'),
        F.try_validate_utf8(content.cast("string")),
        F.lit(',"whole":true}'),
    )
    parsed = F.from_json(
        wrapped,
        f"page struct<{schemas.CRAWL_PAYLOAD}>, whole boolean",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(F.filter(F.array(parsed), lambda value: value["whole"]), 0)["page"]


def make_python_decoder(parse: Callable[[bytes], dict]) -> Decoder:
    """Create an Arrow UDF decoder for formats that need a Python parser. It returns null when ``parse`` fails."""

    def decode(content: Column) -> Column:
        schema = StructType.fromDDL(schemas.CRAWL_PAYLOAD)
        arrow_type = to_arrow_type(schema)

        def parse_payload(payload: bytes | None) -> pa.Scalar:
            try:
                return pa.scalar(
                    None if payload is None else parse(payload), arrow_type
                )
            except Exception:
                return pa.scalar(None, arrow_type)

        @F.arrow_udf(schema)
        def parse_batch(payloads: pa.Array) -> pa.Array:
            return pa.array(map(parse_payload, payloads.to_pylist()), arrow_type)

        return parse_batch(content)

    return decode


def decode_crawl(records: DataFrame, decoder: Decoder = json_payload) -> DataFrame:
    """Decode crawl records, adding the payload fields, ``content_hash`` and ``reject_reason``."""
    payload, page = F.col("payload"), F.col("page")
    paragraphs = F.array_compact(empty_if_null(page["paragraphs"]))
    is_empty = (
        page["title"].isNull() | (page["title"] == "") | (F.size(paragraphs) == 0)
    )
    decoded_df = records.select(
        "*",
        expand_struct(F.struct(decoder(decode_base64_payload(payload)).alias("page"))),
    ).select(
        *records.columns,
        F.when(page.isNull(), "decode_failed")
        .when(is_empty, "empty_input")
        .alias("reject_reason"),
        F.md5(payload).alias("content_hash"),
        F.when(page.isNotNull(), join_non_null(page["paragraphs"], "\n")).alias("body"),
        from_epoch_seconds(page["published"]).alias("published_at"),
        "page.*",
    )
    return decoded_df.drop("published")


def parse_partner_lines(lines: DataFrame) -> DataFrame:
    """Parse partner lines into ``article_id``, ``title`` and ``html``, setting ``reject_reason`` on invalid lines."""
    fields = F.col("fields")
    has_required_fields = F.size(fields) >= 3
    return lines.select(
        "*", expand_struct(F.struct(split_tsv_line("raw_line").alias("fields")))
    ).select(
        *lines.columns,
        F.when(~has_required_fields, "too_few_fields").alias("reject_reason"),
        *(
            F.when(has_required_fields, fields[index]).alias(name)
            for index, name in enumerate(("article_id", "title", "html"))
        ),
    )


def filter_accepted(rows: DataFrame) -> DataFrame:
    """Return the parsed rows that have no ``reject_reason``."""
    return rows.where(F.isnull("reject_reason")).drop("reject_reason")


def _select_article_columns(
    parsed_df: DataFrame,
    source_id_column: str,
    url: Column,
    article_id_column: str,
    text: Column,
) -> DataFrame:
    return parsed_df.select(
        F.col(source_id_column).alias("source_id"),
        "arrived_at",
        "reject_reason",
        url.cast("string").alias("url"),
        F.col(article_id_column).alias("article_id"),
        "title",
        F.when(F.isnull("reject_reason"), text).alias("input_text"),
    )


def _parse_crawl_articles(
    records: DataFrame, decoder: Decoder = json_payload
) -> DataFrame:
    text = F.concat_ws("\t", "title", join_non_null("paragraphs", " "))
    return _select_article_columns(
        decode_crawl(records, decoder), "record_id", F.col("url"), "global_id", text
    )


def _parse_partner_articles(lines: DataFrame) -> DataFrame:
    text = F.concat_ws(" ", "title", strip_html("html"))
    return _select_article_columns(
        parse_partner_lines(lines), "line_id", F.lit(None), "article_id", text
    )


def _parse_crawl_records(lines: DataFrame) -> DataFrame:
    """Parse key/value lines into crawl records. The first field is the URL and the last is the payload."""
    fields = F.col("fields")
    return lines.withColumn(
        "fields", F.split(F.rtrim("raw_line", F.lit(ASCII_WHITESPACE)), "\t")
    ).select(
        F.col("line_id").alias("record_id"),
        fields[0].alias("url"),
        F.col("arrived_at").alias("fetched_at"),
        "arrived_at",
        F.when(F.size(fields) > 1, F.element_at(fields, -1)).alias("payload"),
    )


def _to_feed_lines(lines: DataFrame) -> DataFrame:
    """Assign deterministic ids (path hash plus line number) and use the file modification time as ``arrived_at``."""
    line_id = F.shiftrightunsigned(F.xxhash64("path"), 2) + F.col("line_no")
    return lines.select(
        line_id.alias("line_id"), F.col("modified_at").alias("arrived_at"), "raw_line"
    )


@dataclass(frozen=True)
class Feed:
    """Schema and parsers for an article feed.

    ``articles`` transforms feed rows into the classifier input columns: ``source_id``, ``arrived_at``,
    ``reject_reason``, ``url``, ``article_id``, ``title`` and ``input_text``.
    """

    name: str
    schema: str
    id_column: str
    from_lines: Callable[[DataFrame], DataFrame]
    articles: Callable[[DataFrame], DataFrame]

    def read(self, spark: SparkSession, *input_paths: str) -> DataFrame:
        """Recursively read the feed from any mix of Parquet files, text files and SequenceFiles."""
        dfs = [
            (
                spark.read.schema(self.schema).parquet(
                    *map(files.as_glob, paths), recursiveFileLookup=True
                )
                if file_format == "parquet"
                else self.from_lines(
                    _to_feed_lines(read_lines(spark, file_format, paths))
                )
            )
            for file_format, paths in (
                files.group_paths_by_format(spark, *input_paths) if input_paths else {}
            ).items()
        ]
        return (
            reduce(DataFrame.unionByName, dfs)
            if dfs
            else create_empty_df(spark, self.schema)
        )

    def read_to_parse(self, spark: SparkSession, *input_paths: str) -> DataFrame:
        """Read the feed, partitioned across all cores for parallel parsing."""
        return spread(self.read(spark, *input_paths))


CRAWL_FEED = Feed(
    "crawl",
    schemas.CRAWL_RECORDS,
    "record_id",
    _parse_crawl_records,
    _parse_crawl_articles,
)
PARTNER_FEED = Feed(
    "partner",
    schemas.PARTNER_ARTICLES,
    "line_id",
    lambda lines: lines,
    _parse_partner_articles,
)


def get_feed(name: str, decoder: Decoder = json_payload) -> Feed:
    """Return the ``crawl`` or ``partner`` feed by name. ``decoder`` applies only to crawl payloads."""
    return {
        "crawl": replace(
            CRAWL_FEED, articles=partial(_parse_crawl_articles, decoder=decoder)
        ),
        "partner": PARTNER_FEED,
    }[name]
