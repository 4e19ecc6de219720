"""Queries that run each step with production settings on a directory containing ``documents`` and ``embeddings``.

For steps that output text, the query returns a digest so that runs are easy to compare.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.llm.fill_in_middle import fill_in_middle, frame_documents, restored
from contentrec.llm.frames import frames_sha256
from contentrec.llm.jaccard import jaccard_components
from contentrec.llm.language_id import identify_languages, train_language_identifier
from contentrec.llm.language_model import train_and_score
from contentrec.llm.mixing import Mixture, mix_sources
from contentrec.llm.neighbours import build_index, find_indexed_neighbours
from contentrec.llm.packing import SourceRules, pack_sequences
from contentrec.llm.rows import assign_row_ids, unpacked
from contentrec.llm.secret_scan import BASE_RULES, find_secrets
from contentrec.llm.sharding import write_shards
from contentrec.llm.substring_dedup import remove_repeated_passages
from contentrec.llm.tiered_packing import BYTES_PER_ID, pack_tiered_sequences
from contentrec.llm.vector_dedup import embedding_components
from contentrec.llm.words import extract_words
from contentrec.sources.scratch import (
    materialize_lookup,
    materialize,
    create_scratch_dir,
)
from contentrec.sources.tables import spread


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the documents table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _read_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(read_documents(spark, sf_dir), "doc_id")


def _read_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/embeddings.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    """Return an id-based holdout predicate that other tools can reproduce. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def production_mix(documents: DataFrame) -> Mixture:
    """Mix sources with a budget of 1.5x the corpus word count, weights cycling 3, 1, 2, and at most two epochs."""
    return mix_sources(
        documents,
        lambda sources: dict(zip(sources, cycle([3, 1, 2]))),
        budget=1.5,
        max_epochs=2,
    )


def pack_production_sequences(
    documents: DataFrame, clusters: Sequence[str] = ("text", "doc_id")
) -> DataFrame:
    """Pack sequences of up to 2,048 words, each with at most four sources and no duplicate ``clusters`` values."""
    return pack_sequences(
        documents, capacity=2048, rules=SourceRules(max_sources=4), clusters=clusters
    )


def shuffled_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents as eight shuffled shards with balanced row counts and return a manifest of the rows."""
    written = write_shards(
        read_documents(spark, sf_dir),
        f"{create_scratch_dir(spark, 'shards')}/documents",
        shards=8,
    )
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    return find_indexed_neighbours(
        build_index(_read_embeddings(spark, sf_dir)), F.col("vec_id") % 20 == 0, k=20
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret count per base rule, a digest of those spans, and the spans from all rules."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_texts(spark, sf_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words :func:`production_mix` samples from each document, with its source's target."""
    mixture = production_mix(_read_texts(spark, sf_dir))
    chunks = mixture.blocks.select(F.inline(F.arrays_zip("pieces", "texts")))
    num_spaces = F.octet_length("texts") - F.octet_length(
        F.replace("texts", F.lit(" "))
    )
    word_counts = chunks.groupBy("pieces.row_id").agg(
        F.sum(num_spaces + 1).alias("taken")
    )
    return mixture.sizes.join(word_counts, "row_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.zeroifnull("taken").alias("taken"),
        "source",
    )


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :func:`pack_production_sequences`, also separating near-duplicates (five-word shingles, Jaccard >= 0.8)."""
    records = assign_row_ids(
        _read_texts(spark, sf_dir).select("doc_id", "text", "source"), "doc_id"
    )
    texts = records.select(F.col("row_id").alias("doc_id"), "row.text")
    components = jaccard_components(texts, shingle_words=5, threshold=0.8)
    duplicates = materialize_lookup(
        components.filter(~F.col("kept")).select(
            F.col("doc_id").alias("row_id"), "component_id"
        )
    )
    clustered = unpacked(
        records.join(duplicates, "row_id", "left"),
        component_id=F.coalesce("component_id", "row_id"),
    )
    return pack_production_sequences(
        clustered, clusters=("text", "doc_id", "component_id")
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split and under its unigram baseline."""
    held_out = _is_held_out(10, 0)
    model, scores = train_and_score(_read_texts(spark, sf_dir), trains=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with 25% of the documents held out."""
    documents = _read_texts(spark, sf_dir)
    held_out = _is_held_out(4, 2)
    return identify_languages(
        documents, train_language_identifier(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        F.col("lang_ambiguous").alias("ambiguous"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining words."""
    deduplicated = remove_repeated_passages(_read_texts(spark, sf_dir), min_words=13)
    return deduplicated.select(
        "doc_id", "n_removed", extract_words("text").alias("kept")
    ).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def shingle_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard >= 0.9 on three-word shingles."""
    return jaccard_components(
        _read_texts(spark, sf_dir), shingle_words=3, threshold=0.9
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's connected component and degree, linking pairs with cosine similarity >= 0.9."""
    return embedding_components(_read_embeddings(spark, sf_dir), threshold=0.9)


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store documents as frames, apply fill-in-the-middle to 90%, and hash each output and its restored text."""
    framed = materialize(
        frame_documents(_read_texts(spark, sf_dir).select("doc_id", "text"))
    )
    return fill_in_middle(framed, seed=1, cut_percent=90, spm_percent=20).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("output").alias("output_sha256"),
        frames_sha256(restored("output", "form")).alias("restored_sha256"),
    )


def tiered_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack token ids into sequences of 128, 512 or 2,048 and return each chunk with a checksum of its packed ids."""

    def with_checksum(chunk: Column) -> Column:
        start = (chunk["offset"] * BYTES_PER_ID + 1).cast("int")
        size = (chunk["length"] * BYTES_PER_ID).cast("int")
        return chunk.withField(
            "ids_crc32", F.crc32(F.substring("token_ids", start, size))
        )

    sequences = pack_tiered_sequences(
        read_documents(spark, sf_dir), end_id=1, windows=(128, 512, 2048)
    )
    return sequences.select("*", F.inline(F.transform("pieces", with_checksum))).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "window",
        "step",
        "replica",
    )
