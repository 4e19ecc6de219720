"""Substring deduplication against earlier documents, using one suffix automaton per reference shard.

The corpus is matched against itself, and streaming every document through every shard would be quadratic. The
data is therefore partitioned so that identical word windows always land in the same shard. A window's anchor is
the minimum hash of its shorter n-grams (a minimizer), and the anchor's first occurrence determines the shard.
Windows whose anchor occurs in only one document cannot match and are skipped. Windows with a hot anchor, one
shared by many documents, are partitioned by content hash instead, so common passages do not cause shard skew.

Each shard's automaton is built once. The automata are broadcast if their total size is small, and are
otherwise shuffled only to the tasks that hold their passages. Words are compared as 64-bit hashes.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentrec.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
)
from contentrec.functions.lists import let
from contentrec.llm.arrays import gaps, spans_between
from contentrec.llm.rows import assign_row_ids, unpacked
from contentrec.llm.settings import prefer_small_arrow_batches
from contentrec.llm.suffix_automaton import SuffixAutomaton, build_automaton
from contentrec.llm.words import (
    split_words,
    iter_text_batches,
    hash_windows,
    extract_words,
)
from contentrec.operators.skew import MAX_HOT_KEYS
from contentrec.session import prompt_shuffle_cleanup, get_parallelism
from contentrec.sources.scratch import Workspace, materialize_lookup
from contentrec.sources.tables import is_broadcastable

SHARD_WORDS = 250_000
HOT_ANCHOR_THRESHOLD = 1024

_SAMPLES_PER_HOT_ANCHOR = 32
_WORDS_PER_ROUTE = 256
_LANE_SHARDS = 4
_TEXT_BYTES_PER_CUT = 8 * 2**20
_READERS_TYPE = pa.list_(
    pa.struct({"row_id": pa.int64(), "doc_id": pa.int64(), "start": pa.int32()})
)


def _find_anchor_runs(texts: DataFrame, width: int) -> DataFrame:
    """Return ``(anchor, row_id, start, end)`` for each run of consecutive windows with the same anchor."""
    ngram_size = max(1, width // 2)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches):
            words = split_words(batch["text"], lower=False)
            min_hashes = hash_windows(words.hashes(), ngram_size)
            for _ in range(width - ngram_size):
                min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
            window_counts = np.maximum(words.counts - width + 1, 0)
            row_idx = get_parent_indices(window_counts)
            starts = concat_ranges(np.zeros_like(window_counts), window_counts)
            anchors = min_hashes[lengths_to_offsets(words.counts)[row_idx] + starts]
            run_offsets = np.flatnonzero(
                (starts == 0) | (anchors != np.roll(anchors, 1))
            )
            yield pa.record_batch(
                {
                    "anchor": anchors[run_offsets],
                    "row_id": batch["row_id"].take(row_idx[run_offsets]),
                    "start": starts[run_offsets].astype(np.int32),
                    "end": (
                        starts[run_offsets] + np.diff(run_offsets, append=len(starts))
                    ).astype(np.int32),
                }
            )

    return texts.mapInArrow(
        find_runs, "anchor bigint, row_id bigint, start int, end int"
    )


def _find_hot_anchors(texts: DataFrame, width: int, hot_anchor: int) -> DataFrame:
    """Estimate from a sample which anchors occur at least ``hot_anchor`` times. Affects only load balancing."""
    stride = max(1, hot_anchor // _SAMPLES_PER_HOT_ANCHOR)
    counts = (
        _find_anchor_runs(texts.where(F.xxhash64("row_id") % stride == 0), width)
        .groupBy("anchor")
        .count()
    )
    hot_keys = (
        counts.where(F.col("count") * stride >= hot_anchor)
        .orderBy(F.desc("count"), "anchor")
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select("anchor", F.lit(True).alias("is_hot"))


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs of windows that have the same route. ``runs`` must be sorted."""

    def can_merge(left: Column, right: Column) -> Column:
        return left["end"].eqNullSafe(right["start"]) & left["route"].eqNullSafe(
            right["route"]
        )

    first_runs = F.filter(runs, lambda run, i: ~can_merge(F.get(runs, i - 1), run))
    last_runs = F.filter(runs, lambda run, i: ~can_merge(run, F.get(runs, i + 1)))
    return F.zip_with(
        first_runs, last_runs, lambda first, last: first.withField("end", last["end"])
    )


def _assign_routes(texts: DataFrame, width: int, hot_anchor: int) -> DataFrame:
    """Return ``(row_id, stretches)``: runs of candidate duplicate windows and their routing keys.

    ``route`` is null for hot anchors. ``is_first`` marks runs whose anchors occur in no earlier row.
    """
    runs = _find_anchor_runs(texts, width).join(
        F.broadcast(_find_hot_anchors(texts, width, hot_anchor)), "anchor", "left"
    )
    is_hot = F.col("is_hot").isNotNull()
    runs = runs.withColumn(
        "anchor",
        F.when(is_hot, F.xxhash64("row_id", "start")).otherwise(F.col("anchor")),
    )
    anchor_window = Window.partitionBy("anchor").orderBy("row_id", "start")
    anchor_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    first_row = F.first("row_id").over(anchor_window)
    first_start = F.first("start").over(anchor_window)
    routed = runs.withColumns(
        {
            "route": F.when(
                ~is_hot, F.xxhash64(first_row, F.floor(first_start / _WORDS_PER_ROUTE))
            ),
            "is_first": ~is_hot & (first_row == F.col("row_id")),
            "is_shared": is_hot | (first_row != F.last("row_id").over(anchor_window)),
        }
    )
    candidates = routed.where("is_shared").select(
        "row_id", F.struct("start", "end", "route", "is_first").alias("run")
    )
    by_row = candidates.repartition("row_id").groupBy("row_id")
    return by_row.agg(
        let(F.sort_array(F.collect_list("run")), _merge_adjacent_runs).alias(
            "stretches"
        )
    )


def _extract_passages(routed: DataFrame, width: int) -> DataFrame:
    """Return ``(route, words, doc_id, readers)``: each passage, its earliest document and its candidate duplicates.

    Passages are deduplicated within each batch.
    """

    def split_run(
        word_hashes: np.ndarray, start: int, end: int, route: int | None
    ) -> Iterator[tuple[int, bytes, int]]:
        passage = word_hashes[start : end + width - 1]
        if route is not None:
            yield route, passage.tobytes(), start
        else:
            for offset, window_hash in enumerate(
                hash_windows(passage, width).tolist(), start
            ):
                yield window_hash, word_hashes[
                    offset : offset + width
                ].tobytes(), offset

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_text_batches(batches, _TEXT_BYTES_PER_CUT):
            words, first_doc_ids, candidates = (
                split_words(batch["text"], lower=False),
                {},
                defaultdict(list),
            )
            hashes_by_row = np.split(words.hashes(), np.cumsum(words.counts))
            rows = (
                row.values()
                for row in batch.select(["row_id", "doc_id", "stretches"]).to_pylist()
            )
            for (row_id, doc_id, runs), word_hashes in zip(rows, hashes_by_row):
                for *run, is_first in map(dict.values, runs):
                    for route, passage, start in split_run(word_hashes, *run):
                        first_doc_ids[route, passage] = min(
                            first_doc_ids.get((route, passage), doc_id), doc_id
                        )
                        if not is_first:
                            candidates[route, passage].append((row_id, doc_id, start))
            routes, passages = zip(*first_doc_ids)
            candidate_lists = pa.array(
                [candidates[key] for key in first_doc_ids], _READERS_TYPE
            )
            yield pa.record_batch(
                {
                    "route": routes,
                    "words": passages,
                    "doc_id": [*first_doc_ids.values()],
                    "readers": candidate_lists,
                }
            )

    candidate_schema = "struct<row_id: bigint, doc_id: bigint, start: int>"
    return routed.mapInArrow(
        extract_partition,
        f"route bigint, words binary, doc_id bigint, readers array<{candidate_schema}>",
    )


def _build_automata(passages: DataFrame, num_partitions: int) -> DataFrame:
    """Build ``(shard, automaton)`` from each shard's distinct passages whose route also occurs in a later document."""

    def build_shard(shard: pa.Table) -> pa.Table:
        rows = shard.to_pandas().sort_values("doc_id")
        references = rows[
            rows["doc_id"] < rows.groupby("route")["last_id"].transform("max")
        ]
        words = [np.frombuffer(passage, np.int64) for passage in references["words"]]
        return pa.table(
            {
                "shard": shard["shard"][:1],
                "automaton": [build_automaton(words, references["doc_id"].tolist())],
            }
        )

    last_id = F.max(F.greatest("doc_id", F.array_max("readers.doc_id"))).alias(
        "last_id"
    )
    distinct = passages.groupBy("shard", "route", "words").agg(
        F.min("doc_id").alias("doc_id"), last_id
    )
    return (
        distinct.repartition(num_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(build_shard, "shard bigint, automaton binary")
    )


def _join_automata(
    buckets: DataFrame, automata: DataFrame, bucket_counts: DataFrame
) -> DataFrame:
    """Join each salt bucket (``lane``) to its shard's automaton without reshuffling the buckets."""
    if is_broadcastable(automata):
        return buckets.join(F.broadcast(automata), "shard")
    replicated = automata.join(bucket_counts, "shard").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1))
    )
    return buckets.join(replicated, ["shard", "lane"])


def _match_repeated_spans(buckets: DataFrame, width: int) -> DataFrame:
    """Match each salt bucket's passages against its automaton and return the duplicates as ``(row_id, spans)``."""

    def match_passages(
        automaton: SuffixAutomaton, passages: pa.StructArray
    ) -> pa.RecordBatch:
        encoded = passages.field("words").dictionary_encode()
        words = (
            np.frombuffer(passage, np.int64)
            for passage in encoded.dictionary.to_pylist()
        )
        first_doc_ids = [automaton.first_holders(passage, width) for passage in words]
        candidates, candidate_counts = flatten_lists(passages.field("readers"))
        row_id, doc_id, start = (field.to_numpy() for field in candidates.flatten())
        n_windows = np.array([len(ids) for ids in first_doc_ids])
        passage_idx = np.repeat(encoded.indices.to_numpy(), candidate_counts)
        candidate_idx = get_parent_indices(n_windows[passage_idx])
        is_duplicate = (
            np.concatenate(first_doc_ids)[
                concat_ranges(
                    lengths_to_offsets(n_windows)[passage_idx], n_windows[passage_idx]
                )
            ]
            < doc_id[candidate_idx]
        )
        rows = row_id[candidate_idx][is_duplicate]
        offsets = concat_ranges(start, n_windows[passage_idx])[is_duplicate].astype(
            np.int32
        )
        order = np.lexsort((offsets, rows))
        rows, offsets = rows[order], offsets[order]
        is_span_start = (
            (rows != np.roll(rows, 1))
            | (offsets > np.roll(offsets, 1) + width)
            | (np.arange(len(rows)) == 0)
        )
        spans = pa.StructArray.from_arrays(
            [offsets[is_span_start], offsets[np.roll(is_span_start, -1)] + width],
            ["start", "end"],
        )
        unique_rows, counts = np.unique(rows[is_span_start], return_counts=True)
        return pa.record_batch(
            {"row_id": unique_rows, "spans": to_list_array(spans, counts)}
        )

    def match_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for serialized, passages in zip(batch["automaton"], batch["passages"]):
                yield match_passages(
                    SuffixAutomaton(serialized.as_buffer()), passages.values
                )

    return buckets.mapInArrow(
        match_partition, "row_id bigint, spans array<struct<start: int, end: int>>"
    )


def _find_spans(
    texts: DataFrame, width: int, shard_words: int, hot_anchor: int
) -> DataFrame:
    prefer_small_arrow_batches(texts.sparkSession)
    with Workspace(texts.sparkSession) as workspace, prompt_shuffle_cleanup(
        texts.sparkSession
    ):
        routes = workspace.lookup(_assign_routes(texts, width, hot_anchor))
        passages = workspace.table(
            _extract_passages(texts.join(routes, "row_id"), width).withColumn(
                "size", F.length("words") / 8
            )
        )
        num_shards = math.ceil(
            (passages.agg(F.sum("size")).first()[0] or 1) / shard_words
        )
        num_partitions = max(num_shards, get_parallelism(texts.sparkSession))
        passages = passages.withColumn("shard", F.pmod("route", F.lit(num_shards)))
        automata = workspace.table(_build_automata(passages, num_partitions))

        # Salt skewed shards: one with many candidate duplicates is split into several buckets ("lanes").
        candidates = passages.where(F.size("readers") > 0)
        load = F.sum((F.col("size") - width + 1) * F.size("readers")) / (
            _LANE_SHARDS * shard_words
        )
        bucket_counts = workspace.lookup(
            candidates.groupBy("shard").agg(F.ceil(load).alias("lanes"))
        )
        salt = F.pmod(F.xxhash64(F.col("readers")[0]["row_id"]), "lanes")
        salted = (
            candidates.join(bucket_counts, "shard")
            .withColumn("lane", salt)
            .repartition(num_partitions, "shard", "lane")
        )
        buckets = salted.groupBy("shard", "lane").agg(
            F.collect_list(F.struct("words", "readers")).alias("passages")
        )
        spans = _match_repeated_spans(
            _join_automata(buckets, automata, bucket_counts), width
        ).groupBy("row_id")
        return materialize_lookup(
            spans.agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias("spans"))
        )


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 50,
    shard_words: int = SHARD_WORDS,
    hot_anchor: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove every run of ``min_words`` words that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal removed spans as ``(start, end)`` word offsets, and their total length ``n_removed``.
    Matching is exact, case-sensitive and based on the original input. If words are removed from a text, the rest
    are joined by single spaces; all other texts, including null and empty ones, are unchanged. Duplicates within
    a document, or between rows with the same id, are kept. Rows with a null id pass through and are excluded
    from matching. ``shard_words`` and ``hot_anchor`` bound the work per task and do not affect the result. Each
    text is loaded whole, so task memory scales with the longest. Other columns are preserved unless their names
    collide with an added column. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("a passage must have at least one word")
    records = assign_row_ids(documents, "doc_id")
    texts = records.select(
        "row_id", F.col("row.doc_id").cast("bigint").alias("doc_id"), "row.text"
    )
    spans = _find_spans(
        texts.where(F.col("doc_id").isNotNull()), min_words, shard_words, hot_anchor
    )

    def join_remaining_words(words: Column) -> Column:
        def slice_words(gap: Column) -> Column:
            return F.slice(
                words,
                gap["start"] + 1,
                F.coalesce(gap["end"], F.size(words)) - gap["start"],
            )

        return F.array_join(F.flatten(F.transform("kept", slice_words)), " ")

    all_spans = F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType))
    annotated = records.join(spans, "row_id", "left").withColumn(
        "kept", gaps(all_spans, F.lit(None).cast("int"))
    )
    annotated = annotated.withColumn("removed", spans_between(F.col("kept")))
    n_removed = F.aggregate(
        "removed", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return unpacked(
        annotated,
        text=F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
            let(extract_words("row.text"), join_remaining_words)
        ),
        removed=F.col("removed"),
        n_removed=n_removed.cast("bigint"),
    )
