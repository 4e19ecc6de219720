"""Build the serving index, which maps keys to ranked documents, and the per-document detail and info tables."""

import operator
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.lists import empty_if_null, sorted_distinct
from contentrec.functions.times import DAY, timestamp_literal
from contentrec.operators.skew import rank_within
from contentrec.sources.config import parse_rules
from contentrec.sources.schemas import SIGNALS
from contentrec.sources.tables import broadcast_if_small

MIN_LIST_SIZE = 20


def index_keys() -> Column:
    """Return a document's distinct index keys, built from its language, categories and tags."""

    def build_keys(prefix: str, values: Column | str) -> Column:
        non_empty = F.filter(
            F.transform(empty_if_null(values), lambda value: F.trim(value)),
            lambda value: value != "",
        )
        return F.transform(
            non_empty, lambda value: F.concat(F.lit(f"{prefix}_"), F.lower(value))
        )

    key_arrays = (
        build_keys("lang", F.array("lang")),
        build_keys("category", "categories"),
        build_keys("tag", "tags"),
    )
    return F.array_distinct(F.concat(*key_arrays))


def score_postings(documents: DataFrame, config: DataFrame, *carry: str) -> DataFrame:
    """Return ``(index_key, doc_id, score)``, summing engagement signals weighted by the key's rule (default 1)."""
    postings = documents.select(
        F.explode(index_keys()).alias("index_key"), "doc_id", "signals", *carry
    )
    weighted_signals = (
        F.coalesce(F.col("signals")[name], F.lit(0)) * F.coalesce(name, F.lit(1.0))
        for name in SIGNALS
    )
    with_weights = postings.join(
        broadcast_if_small(parse_rules(config, "index_scoring")), "index_key", "left"
    )
    return with_weights.select(
        "index_key",
        "doc_id",
        reduce(operator.add, weighted_signals).alias("score"),
        *carry,
    )


def build_rule_index(
    documents: DataFrame,
    config: DataFrame,
    *carry: str,
    min_list_size: int = MIN_LIST_SIZE,
) -> DataFrame:
    """Return rule-scored postings with their ``list_rank``, dropping lists shorter than ``min_list_size``."""
    ranked = rank_within(
        score_postings(documents, config, *carry),
        ["index_key"],
        [F.desc("score"), "doc_id"],
    )
    return ranked.filter(F.col("list_size") >= min_list_size).drop("list_size")


def index_by_freshness(
    documents: DataFrame, as_of: datetime, *carry: str, half_life: timedelta = DAY
) -> DataFrame:
    """Rank all postings newest first per key, adding ``age_seconds`` and a ``score`` that halves every half-life."""
    age_micros = F.unix_micros(timestamp_literal(as_of)) - F.unix_micros(
        F.coalesce("published_at", "updated_at")
    )
    age_seconds = F.call_function(
        "div", F.greatest(age_micros, F.lit(0)), F.lit(1_000_000)
    )
    postings = documents.select(
        F.explode(index_keys()).alias("index_key"),
        "doc_id",
        age_seconds.alias("age_seconds"),
        *carry,
    )
    ranked = rank_within(postings, ["index_key"], ["age_seconds", "doc_id"]).drop(
        "list_size"
    )
    return ranked.withColumn(
        "score", F.pow(0.5, F.col("age_seconds") / half_life.total_seconds())
    )


def index_statistics(
    postings: DataFrame, min_list_size: int = MIN_LIST_SIZE
) -> DataFrame:
    """Return each posting list's size, score statistics and whether it is long enough to be served."""
    statistics = postings.groupBy("index_key").agg(
        F.count("*").alias("list_size"),
        F.min("score").alias("min_score"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    )
    return statistics.withColumn("is_served", F.col("list_size") >= min_list_size)


def detail_table(documents: DataFrame) -> DataFrame:
    """Select the display fields of each document."""
    return documents.select(
        "doc_id", "url", "title", "body", "published_at", "source_name"
    )


def info_table(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the document metadata needed for ranking, excluding the text."""
    labels = (sorted_distinct(name).alias(name) for name in ("categories", "tags"))
    return documents.select(
        "doc_id", "lang", "source_rank", *labels, "signals", *extra_cols
    )
