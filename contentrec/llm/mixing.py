"""Weighted mixing of data sources in fixed-length blocks of words.

Each source's documents are concatenated in a seeded order and split into blocks. Every output shard allocates
its slots to sources with a multinomial draw. A source's n-th slot is mapped to a block index by a
pseudorandom permutation that changes each epoch, and that index is the key for joining blocks to slots.
No step collects a whole source on the driver or in a single partition.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentrec.batches import get_parent_indices, concat_ranges
from contentrec.functions.lists import let
from contentrec.llm.rows import assign_row_ids, unpacked
from contentrec.llm.words import mix64, word_count, extract_words
from contentrec.session import get_parallelism
from contentrec.sources.scratch import materialize_lookup, materialize

MAX_SOURCES = 100_000

_BUCKET_BITS = 12
_FEISTEL_ROUNDS = 6

Source = str | None


def allocate_word_budget(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split ``budget`` words by weight, capping sources at ``max_epochs`` epochs and redistributing the excess."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_words = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    targets = dict.fromkeys(sizes, 0.0)
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            Fraction(max_epochs) * sizes[source],
            remaining_words * positive_weights[source] / remaining_weight,
        )
        remaining_words = remaining_words - target
        remaining_weight = remaining_weight - positive_weights[source]
        targets[source] = float(target)
    return targets


def permuted(indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index to its position in a keyed pseudorandom permutation of ``range(size)``.

    Uses cycle walking: a Feistel network over the next power of four is reapplied until the result is in range.
    """
    half_bits = (np.frexp(sizes)[1].astype(np.int64) + 1) // 2
    positions = indices.copy()
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        high = positions[pending] >> bits
        low = positions[pending] & ((1 << bits) - 1)
        for round_index in range(_FEISTEL_ROUNDS):
            round_hash = mix64(
                keys[pending] ^ (low * _FEISTEL_ROUNDS + round_index)
            ).view(np.int64)
            high, low = low, high ^ (round_hash & ((1 << bits) - 1))
        positions[pending] = high << bits | low
        pending = pending[positions[pending] >= sizes[pending]]
    return positions


def allocate_shard_slots(
    quotas: np.ndarray, shard: int, shard_blocks: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each source's slot count in ``shard`` and its total across all preceding shards.

    The shard range is repeatedly bisected, with the first half's slots drawn from a multinomial over the
    remaining quotas. Draws are seeded by their range, so any task can compute any shard's counts independently,
    and the counts across all shards sum exactly to the quotas.
    """
    start = 0
    end = math.ceil(quotas.sum() / shard_blocks)
    counts, offsets = quotas, np.zeros_like(quotas)
    while end - start > 1:
        middle = (start + end) // 2
        rng = np.random.default_rng([seed, start, end])
        drawn = np.zeros_like(quotas)
        while unfilled_slots := (middle - start) * shard_blocks - drawn.sum():
            remaining = counts - drawn
            drawn += np.minimum(
                rng.multinomial(unfilled_slots, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            end, counts = middle, drawn
        else:
            start = middle
            counts = counts - drawn
            offsets = offsets + drawn
    return counts, offsets


def _assign_slots(
    spark: SparkSession,
    sizes: np.ndarray,
    targets: np.ndarray,
    block_words: int,
    shard_blocks: int,
    seed: int,
) -> DataFrame:
    """Assign each output slot a source, a block and the number of words to take from it."""
    blocks_per_epoch = -(-sizes // block_words)
    full_epochs, remainder = np.divmod(targets, np.maximum(sizes, 1))
    quotas = full_epochs * blocks_per_epoch - (-remainder // block_words)

    def generate_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            counts, offsets = allocate_shard_slots(quotas, shard, shard_blocks, seed)
            source_ids = get_parent_indices(counts)
            epoch, position = np.divmod(
                concat_ranges(offsets, counts), blocks_per_epoch[source_ids]
            )
            keys = mix64(mix64(source_ids << 32 | epoch).view(np.int64) ^ seed).view(
                np.int64
            )
            # Keep a source's partial final block last, so the word offset of every position is known.
            full_blocks = sizes[source_ids] // block_words
            block_ids = position.copy()
            is_full = position < full_blocks
            block_ids[is_full] = permuted(
                position[is_full], full_blocks[is_full], keys[is_full]
            )
            epoch_words = np.minimum(
                sizes[source_ids], targets[source_ids] - epoch * sizes[source_ids]
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_ids), shard),
                    "slot": np.random.default_rng([seed, shard]).permutation(
                        len(source_ids)
                    ),
                    "source_no": source_ids,
                    "epoch": epoch,
                    "block": block_ids,
                    "n_words": np.minimum(
                        block_words, epoch_words - position * block_words
                    ),
                }
            )

    num_shards = math.ceil(quotas.sum() / shard_blocks)
    schema = "shard bigint, slot bigint, source_no bigint, epoch bigint, block bigint, n_words bigint"
    return spark.range(
        num_shards, numPartitions=max(1, min(num_shards, get_parallelism(spark)))
    ).mapInArrow(generate_slots, schema)


def _compute_stream_offsets(doc_sizes_df: DataFrame, seed: int) -> DataFrame:
    """Compute each document's word offset in its source's stream, using a prefix sum split across hash buckets."""
    hashed_df = doc_sizes_df.filter(F.col("size") > 0).withColumn(
        "order", F.xxhash64(F.lit(seed), "row_id")
    )
    bucketed_df = hashed_df.withColumn("lane", F.shiftright("order", 64 - _BUCKET_BITS))
    totals_df = bucketed_df.groupBy("source_no", "lane").agg(
        F.sum("size").alias("total")
    )
    totals_df = totals_df.withColumn(
        "before", F.sum("total").over(Window.partitionBy("source_no").orderBy("lane"))
    )
    running_total = F.sum("size").over(
        Window.partitionBy("source_no", "lane").orderBy("order", "row_id")
    )
    offset = F.col("before") - F.col("total") + running_total - F.col("size")
    return bucketed_df.join(totals_df, ["source_no", "lane"]).select(
        "row_id", "source_no", "size", offset.alias("offset")
    )


def _build_source_blocks(
    records_df: DataFrame, offsets_df: DataFrame, block_words: int
) -> DataFrame:
    """Return ``(source_no, block, pieces, texts)`` with each block's document spans and their text."""
    offset, size = F.col("offset"), F.col("size")
    block_ids = F.sequence(
        *(
            F.call_function("div", pos, F.lit(block_words))
            for pos in (offset, offset + size - 1)
        )
    )
    words_df = records_df.join(offsets_df, "row_id").withColumn(
        "words", extract_words("row.text")
    )
    words_df = words_df.withColumn("block", F.explode_outer(block_ids))
    block_start = F.col("block") * block_words - offset
    first_word = F.greatest(block_start, F.lit(0))
    length = F.least(block_start + block_words, size) - first_word
    spans_df = words_df.select(
        "source_no",
        "block",
        (first_word - block_start).alias("at"),
        "row_id",
        F.col("row.doc_id").alias("doc_id"),
        first_word.alias("first_word"),
        length.alias("n_words"),
        F.array_join(F.slice("words", first_word + 1, length), " ").alias("text"),
    )
    return (
        spans_df.repartition("source_no", "block")
        .groupBy("source_no", "block")
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("at", "row_id", "doc_id", "first_word", "n_words")
                )
            ).alias("pieces"),
            F.sort_array(F.collect_list(F.struct("at", "text")))["text"].alias("texts"),
        )
    )


def _truncate_final_blocks(blocks_df: DataFrame) -> DataFrame:
    """Truncate each source's last sampled block to meet its target word count."""

    def clip_length(span: Column) -> Column:
        return F.least(span["n_words"], F.col("n_words") - span["at"])

    def truncate_text(span: Column, index: Column) -> Column:
        text = F.col("texts")[index]
        truncated = F.call_function(
            "substring_index", text, F.lit(" "), clip_length(span).cast("int")
        )
        return F.when(clip_length(span) < span["n_words"], truncated).otherwise(text)

    retained_spans = F.filter("pieces", lambda span: clip_length(span) > 0)
    clipped_spans = F.transform(
        retained_spans, lambda span: span.withField("n_words", clip_length(span))
    )
    return blocks_df.withColumns(
        {"pieces": clipped_spans, "texts": F.transform(retained_spans, truncate_text)}
    )


@dataclass(frozen=True)
class Mixture:
    """The result of :func:`mix_sources`.

    ``blocks``  ``(shard, slot, source, epoch, block, n_words, pieces, texts)``. ``pieces`` lists document
                spans as ``(at, row_id, doc_id, first_word, n_words)``, and ``texts`` holds the text of each.
    ``sizes``   ``(row_id, doc_id, source, size, source_size, target)`` for every input row, measured in words.
    """

    records: DataFrame
    sizes: DataFrame
    blocks: DataFrame

    def documents(self) -> DataFrame:
        """Return the mixture in the input schema, with one row per document for each epoch that samples from it.

        Fully sampled documents keep their original text. Otherwise the text is the sampled spans, one per line.
        """
        spans_df = self.blocks.select("epoch", F.inline("pieces"))
        spans = F.sort_array(F.collect_list(F.struct("first_word", "n_words")))
        sampled_df = spans_df.groupBy("row_id", "epoch").agg(
            spans.alias("stretches"), F.sum("n_words").alias("taken")
        )
        sampled_df = sampled_df.join(self.sizes, "row_id").select(
            "row_id",
            F.when(F.col("taken") < F.col("size"), F.col("stretches")).alias(
                "stretches"
            ),
        )

        def build_excerpt(words: Column) -> Column:
            def get_span_text(span: Column) -> Column:
                return F.array_join(
                    F.slice(words, span["first_word"] + 1, span["n_words"]), " "
                )

            return F.array_join(F.transform("stretches", get_span_text), "\n")

        text = F.when(F.col("stretches").isNull(), F.col("row.text")).otherwise(
            let(extract_words("row.text"), build_excerpt)
        )
        return unpacked(
            self.records.join(materialize_lookup(sampled_df), "row_id"), text=text
        )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]],
    budget: float = 1.0,
    max_epochs: float = 2,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> Mixture:
    """Sample ``budget`` times the corpus word count from its sources by weight, in shards of ``shard_blocks`` blocks.

    ``weights`` may be a callable that receives the sources sorted by code point, nulls last. Null is a valid
    source, and sources without a weight are excluded. No source is read more than ``max_epochs`` times. Each
    contributes exactly its target, rounded to a whole word, so only the last block of an epoch can be partial.

    Texts with no words are skipped, long texts span multiple blocks, and rows are not deduplicated. The result
    is deterministic regardless of partitioning. Raises ``ValueError`` for more than ``MAX_SOURCES`` sources.
    Other columns do not affect the mixing, regardless of name. Empty input gives an empty mixture.
    """
    spark = documents.sparkSession
    records_df = assign_row_ids(documents, "doc_id")
    doc_sizes_df = materialize(
        records_df.select(
            "row_id", "row.doc_id", "row.source", word_count("row.text").alias("size")
        )
    )
    sizes = dict(
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(sizes) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    source_names = sorted(sizes, key=lambda source: (source is None, source))
    source_weights = weights(source_names) if callable(weights) else weights
    targets = allocate_word_budget(
        sizes, source_weights, budget * sum(sizes.values()), max_epochs
    )

    source_sizes = np.array([sizes[name] for name in source_names], np.int64)
    source_targets = np.array([targets[name] for name in source_names], np.float64)
    columns = [
        np.arange(len(source_names)),
        pa.array(source_names, pa.string()),
        source_sizes,
        source_targets,
    ]
    sources_df = F.broadcast(
        spark.createDataFrame(
            pa.table(columns, ["source_no", "name", "source_size", "target"])
        )
    )
    doc_sizes_df = doc_sizes_df.join(
        sources_df, F.col("source").eqNullSafe(F.col("name"))
    )

    slots_df = _assign_slots(
        spark,
        source_sizes,
        np.rint(source_targets).astype(np.int64),
        block_words,
        shard_blocks,
        seed,
    )
    source_blocks_df = _build_source_blocks(
        records_df,
        materialize_lookup(_compute_stream_offsets(doc_sizes_df, seed)),
        block_words,
    )
    blocks_df = _truncate_final_blocks(
        source_blocks_df.join(slots_df, ["source_no", "block"])
    ).join(sources_df, "source_no")
    return Mixture(
        records_df,
        doc_sizes_df.select(
            "row_id", "doc_id", "source", "size", "source_size", "target"
        ),
        blocks_df.select(
            "shard",
            "slot",
            F.col("name").alias("source"),
            "epoch",
            "block",
            "n_words",
            "pieces",
            "texts",
        ),
    )
