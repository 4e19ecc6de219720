"""Five-stage pipeline that converts raw documents into packed training sequences.

    python corpus_pipeline.py FOLDER OUTPUT

Each stage takes a Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns, regardless of name. Every row is treated as a document,
even if its ID is null or duplicated. Texts of any length are read in full, and empty input yields empty output.
"""

import argparse
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.llm.jaccard import drop_near_duplicates
from contentrec.llm.language_id import (
    LanguageIdModel,
    has_letter,
    drop_ambiguous_language_rows,
    train_language_identifier,
)
from contentrec.llm.queries import (
    production_mix,
    pack_production_sequences,
    read_documents,
)
from contentrec.llm.secret_scan import redact_secrets
from contentrec.session import start_session
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import spread

_log = logging.getLogger(__name__)


def _apply_and_update_n_chars(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transformation and recompute ``n_chars`` for rows whose text changed."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    transformed_df = transform(
        docs.withColumn(
            "n_chars", F.struct("n_chars", F.xxhash64("text").alias("text_hash"))
        )
    )
    is_unchanged = F.xxhash64("text") == F.col("n_chars.text_hash")
    text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return transformed_df.withColumn(
        "n_chars", F.when(is_unchanged, F.col("n_chars.n_chars")).otherwise(text_length)
    )


def keep_clear_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    model: LanguageIdModel | None = None,
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or has an ambiguous language.

    If no ``model`` is provided, one is trained on the rows with a ``lang`` label. Labelled and unlabelled rows are
    both classified by their text. If no row is labelled, ambiguity cannot be determined, so a warning is logged
    and every text containing a letter is retained.
    """
    model = model or train_language_identifier(docs)
    if not model.languages:
        _log.warning(
            "no document has a language to learn from, so only texts without letters are dropped"
        )
        return docs.filter(has_letter(F.col("text")))
    return drop_ambiguous_language_rows(spread(docs), model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest ID per cluster.

    Null IDs sort last, and identical rows are deduplicated to one. Texts with no words are always retained.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder. No rows are dropped; rows with no secrets or no text are unchanged."""
    return _apply_and_update_n_chars(docs, redact_secrets)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate or drop documents so that each source meets its target word count.

    Upsampled copies keep their ID. Null is treated as a separate source, and texts with no words are dropped.
    """
    return _apply_and_update_n_chars(docs, lambda df: production_mix(df).documents())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all words into sequences, splitting long texts. Duplicate texts or IDs never share a sequence."""
    return pack_production_sequences(docs)


STAGES = [
    ("language_id", keep_clear_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("secret_scan", redact),
    ("source_mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("folder", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new location for the sequences")
    options = parser.parse_args()
    run(start_session("corpus stages"), options.folder).write.parquet(options.output)
