"""Small, manually maintained config files: rule tables, stop words, trending lists and the feature dictionary.

All files are loaded into one DataFrame with the columns ``(file_name, line_no, raw_line)``.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentrec.functions.fields import strip, split_tsv_line, to_decimal, to_integer
from contentrec.sources import files, schemas
from contentrec.sources.tables import read_table

# Stop words are embedded in the query plan, so their count is capped.
MAX_STOP_WORDS = 50_000


@dataclass(frozen=True)
class RuleFileSpec:
    """Schema of a headerless TSV rule file. The ``key`` fields must be adjacent."""

    fields: tuple[str, ...]
    key: tuple[str, ...]
    ignore_case: bool = False
    integers: tuple[str, ...] = ()
    decimals: tuple[str, ...] = ()

    @property
    def values(self) -> tuple[str, ...]:
        """The fields that follow the key."""
        return self.fields[self.fields.index(self.key[-1]) + 1 :]


_SOURCE_FIELDS = ("source_name", "unused", "source_rank")

RULE_FILES = {
    "source_domain": RuleFileSpec(
        ("site", *_SOURCE_FIELDS),
        ("site",),
        ignore_case=True,
        integers=("source_rank",),
    ),
    "source_prefix": RuleFileSpec(
        ("prefix", *_SOURCE_FIELDS), ("prefix",), integers=("source_rank",)
    ),
    "category_inlink": RuleFileSpec(
        ("site", "inlink", "category", "unused"), ("inlink",)
    ),
    "category_section": RuleFileSpec(
        ("site", "section", "category"), ("site", "section"), ignore_case=True
    ),
    "category_crumbs": RuleFileSpec(
        ("site", "crumbs", "category"), ("site", "crumbs"), ignore_case=True
    ),
    "category_url": RuleFileSpec(("prefix", "category"), ("prefix",)),
    "category_expand": RuleFileSpec(
        ("category", "keyword", "additions"), ("category", "keyword")
    ),
    "index_scoring": RuleFileSpec(
        ("kind", "index_key", "unused", *schemas.SIGNALS),
        ("index_key",),
        True,
        decimals=schemas.SIGNALS,
    ),
}


def read_config(spark: SparkSession, path: str) -> DataFrame:
    """Read config lines from a Parquet table or a directory of text files. ``file_name`` excludes the extension."""
    if files.file_format(spark, path) == "parquet":
        return read_table(spark, path, schemas.CONFIG_LINES)
    lines_df = spark.read.text(path, wholetext=True).select(
        F.substring_index("_metadata.file_name", ".", 1).alias("file_name"),
        F.posexplode(F.split(F.regexp_replace("value", r"\A﻿|\n\z", ""), "\n")).alias(
            "at", "raw_line"
        ),
    )
    return lines_df.select(
        "file_name", (F.col("at") + 1).cast("bigint").alias("line_no"), "raw_line"
    )


def _filter_by_file(config: DataFrame, file_name: str) -> DataFrame:
    return config.filter(F.col("file_name") == file_name)


def _cast_field(spec: RuleFileSpec, name: str, raw_value: Column) -> Column:
    if name in spec.integers:
        return to_integer(raw_value)
    return to_decimal(raw_value) if name in spec.decimals else raw_value


def _parse_rule_lines(config: DataFrame, file_name: str) -> DataFrame:
    """Split each line of a rule file into string columns and flag valid rules with ``is_rule``."""
    spec = RULE_FILES[file_name]
    fields = F.col("fields")
    raw_columns = {name: F.get(fields, index) for index, name in enumerate(spec.fields)}
    if spec.ignore_case:
        raw_columns |= {name: F.lower(raw_columns[name]) for name in spec.key}
    is_rule = (
        (F.size(fields) == len(raw_columns))
        & ~F.array_contains(fields, "")
        & ~fields[0].startswith("#")
    )
    for name in spec.integers + spec.decimals:
        is_rule &= _cast_field(spec, name, raw_columns[name]).isNotNull()
    lines_df = _filter_by_file(config, file_name).withColumn(
        "fields", F.transform(F.split("raw_line", "\t"), strip)
    )
    return lines_df.withColumns({"is_rule": is_rule, **raw_columns})


def parse_rules(config: DataFrame, file_name: str) -> DataFrame:
    """Parse a rule file into a typed DataFrame and deduplicate by key, keeping the last line."""
    spec = RULE_FILES[file_name]
    rules_df = _parse_rule_lines(config, file_name).filter("is_rule")
    deduplicated_df = rules_df.groupBy(*spec.key).agg(
        F.max_by(F.struct(*spec.values), "line_no").alias("rule")
    )
    value_columns = [
        _cast_field(spec, name, F.col("rule")[name]).alias(name) for name in spec.values
    ]
    return deduplicated_df.select(*spec.key, *value_columns).drop("unused")


def audit_rules(config: DataFrame) -> DataFrame:
    """Return all rule file lines with a ``verdict`` of ``used``, ``overridden`` or ``skipped``."""

    def select_audit_columns(file_name: str, spec: RuleFileSpec) -> DataFrame:
        return _parse_rule_lines(config, file_name).select(
            "file_name",
            "line_no",
            "raw_line",
            F.when(F.col("is_rule"), F.concat_ws("\t", *spec.key)).alias("rule_key"),
            F.when(F.col("is_rule"), F.concat_ws("\t", *spec.values)).alias(
                "rule_value"
            ),
        )

    lines_df = reduce(
        DataFrame.unionByName,
        (select_audit_columns(*rule_file) for rule_file in RULE_FILES.items()),
    )
    is_last = F.col("line_no") == F.max("line_no").over(
        Window.partitionBy("file_name", "rule_key")
    )
    verdict = (
        F.when(F.isnull("rule_key"), "skipped")
        .when(is_last, "used")
        .otherwise("overridden")
    )
    return lines_df.withColumn("verdict", verdict)


def stop_words(config: DataFrame) -> list[str]:
    """Return the distinct words in the ``stop_words`` file, lowercased and sorted."""
    rows = (
        _filter_by_file(config, "stop_words")
        .select(F.lower(strip("raw_line")))
        .take(MAX_STOP_WORDS + 1)
    )
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"the file stop_words has more than {MAX_STOP_WORDS} lines")
    return sorted({word for (word,) in rows if word})


def parse_hot_lists(config: DataFrame) -> DataFrame:
    """Return the phrases in the ``hot_*`` files, ranked within each list by first occurrence."""
    phrases_df = (
        config.filter(F.col("file_name").startswith("hot_") & (strip("raw_line") != ""))
        .groupBy(
            F.col("file_name").alias("list_name"), strip("raw_line").alias("phrase")
        )
        .agg(F.min("line_no").alias("line_no"))
    )
    rank = F.row_number().over(Window.partitionBy("list_name").orderBy("line_no"))
    return phrases_df.select(
        "list_name", "phrase", rank.cast("bigint").alias("list_rank")
    )


def parse_dictionary_lines(config: DataFrame) -> DataFrame:
    """Parse the ``feature_dict`` file, keeping lines with a feature name and an integer id."""
    fields = split_tsv_line("raw_line")
    lines_df = _filter_by_file(config, "feature_dict").select(
        "line_no",
        fields[0].alias("feature_name"),
        to_integer(F.get(fields, 1)).alias("feature_id"),
    )
    return lines_df.filter(F.isnotnull("feature_id"))
