"""Best-fit bin packing of documents into training sequences, subject to source and duplicate constraints.

Documents are hash-partitioned into blocks of bounded size, which spreads hot sources and duplicates evenly.
Within a block, large duplicate clusters are packed first, since each of their chunks needs a separate bin anyway.
The remaining chunks follow in decreasing length. Each goes into the fullest bin with enough space and no conflict.
"""

from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import to_list_array, lengths_to_offsets, slice_by_cost
from contentrec.llm.blocks import Block, map_blocks
from contentrec.llm.settings import prefer_small_arrow_batches

BLOCK_ROWS = 8192

_BLOCK_BYTES = 16 * 2**20
_WORDS_PER_BATCH = 2**17
_MIN_HOT_GROUP_SIZE = 16


@dataclass(frozen=True)
class SourceRules:
    """Constraints on which sources may share a sequence.

    ``max_sources`` limits the number of distinct sources per sequence. ``apart`` lists mutually exclusive
    pairs; a source paired with itself appears at most once per sequence.
    """

    max_sources: int | None = None
    apart: Collection[tuple[str | None, str | None]] = ()


@dataclass(slots=True)
class _Bin:
    number: int
    room: int
    sources: int = 0
    clusters: int = 0


class _OpenBins:
    """Bins indexed by remaining capacity, with a bitmap of the capacities present."""

    def __init__(self):
        self._by_room: dict[int, dict[int, _Bin]] = defaultdict(dict)
        self._rooms = 0

    def add(self, open_bin: _Bin) -> None:
        self._by_room[open_bin.room][open_bin.number] = open_bin
        self._rooms |= 1 << open_bin.room

    def remove(self, open_bin: _Bin) -> None:
        del self._by_room[open_bin.room][open_bin.number]
        if not self._by_room[open_bin.room]:
            self._rooms ^= 1 << open_bin.room

    def successors(self, min_capacity: int) -> Iterator[_Bin]:
        """Yield bins with at least ``min_capacity`` remaining, best fit first."""
        while capacity_bits := self._rooms >> min_capacity:
            min_capacity += (capacity_bits & -capacity_bits).bit_length()
            yield from self._by_room[min_capacity - 1].values()


def pack_best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence[Collection],
    capacity: int,
    rules: SourceRules,
) -> Iterator[tuple[int, int]]:
    """Yield (bin number, offset in bin) for each chunk in order. A chunk may belong to any number of clusters."""
    source_bits = {source: 1 << i for i, source in enumerate(dict.fromkeys(sources))}
    shared_clusters = (
        cluster
        for cluster, count in Counter(chain.from_iterable(clusters)).items()
        if count > 1
    )
    cluster_bits = {cluster: 1 << i for i, cluster in enumerate(shared_clusters)}
    exclusion_masks = defaultdict(int)
    for left, right in rules.apart:
        exclusion_masks[left] |= source_bits.get(right, 0)
        exclusion_masks[right] |= source_bits.get(left, 0)
    max_sources = rules.max_sources or len(source_bits)

    bins, num_bins = _OpenBins(), 0
    for size, source, chunk_clusters in zip(sizes, sources, clusters):
        source_bit = source_bits[source]
        exclusion_mask = exclusion_masks[source]
        cluster_mask = sum(
            cluster_bits.get(cluster, 0) for cluster in set(chunk_clusters)
        )
        for target_bin in bins.successors(size):
            conflicts = (
                target_bin.clusters & cluster_mask
                or target_bin.sources & exclusion_mask
            )
            if (
                not conflicts
                and (target_bin.sources | source_bit).bit_count() <= max_sources
            ):
                bins.remove(target_bin)
                break
        else:
            target_bin = _Bin(num_bins, capacity)
            num_bins = num_bins + 1
        yield target_bin.number, capacity - target_bin.room
        target_bin.room -= size
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_mask
        bins.add(target_bin)


def _chunk_texts(
    texts: pa.ChunkedArray, capacity: int
) -> Iterator[tuple[int, int, int, bytes | None]]:
    """Yield (row index, word offset, word count, text) per chunk. The text is None if the row was not split."""
    for row, text in enumerate(texts):
        words = (text.as_py() or b"").split()
        for start in range(0, len(words), capacity):
            chunk_text = (
                None
                if len(words) <= capacity
                else b" ".join(words[start : start + capacity])
            )
            yield row, start, min(len(words) - start, capacity), chunk_text


def _pack_block(
    block: Block, capacity: int, rules: SourceRules
) -> Iterator[pa.RecordBatch]:
    raw_texts = block.rows["text"].cast(pa.binary())
    chunks = list(_chunk_texts(raw_texts, capacity))
    if not chunks:
        return
    sources = block.rows["source"].to_pylist()
    clusters = block.rows["clusters"].to_pylist()
    cluster_sizes = Counter(key for row, *_ in chunks for key in clusters[row])
    in_hot_cluster = [
        any(cluster_sizes[key] >= _MIN_HOT_GROUP_SIZE for key in keys)
        for keys in clusters
    ]
    rows, first_words, lengths, chunk_texts = zip(
        *sorted(chunks, key=lambda chunk: (-in_hot_cluster[chunk[0]], -chunk[2]))
    )
    assignments = pack_best_fit(
        lengths,
        [sources[row] for row in rows],
        [clusters[row] for row in rows],
        capacity,
        rules,
    )
    bin_ids = np.array([bin_id for bin_id, _ in assignments])
    order = np.argsort(bin_ids, kind="stable")
    counts = np.bincount(bin_ids)
    rows, first_words, lengths = np.array([rows, first_words, lengths])[:, order]
    list_columns = {
        "doc_ids": block.rows["doc_id"].take(rows).combine_chunks(),
        "sources": block.rows["source"].take(rows).combine_chunks(),
        "first_words": first_words,
        "lengths": lengths,
    }
    offsets = lengths_to_offsets(counts)
    n_words = np.add.reduceat(lengths, offsets[:-1])
    columns = {"sequence_id": block.unique(np.arange(len(counts))), "n_words": n_words}
    columns |= {
        name: to_list_array(values, counts) for name, values in list_columns.items()
    }
    sequences = pa.record_batch(columns)
    # Copy texts out of the block a few sequences at a time to limit memory use.
    for batch in slice_by_cost(n_words, _WORDS_PER_BATCH):
        chunk_slice = slice(offsets[batch.start], offsets[batch.stop])
        texts = pa.array(
            [
                chunk_texts[i] or raw_texts[row].as_py()
                for i, row in zip(order[chunk_slice], rows[chunk_slice])
            ],
            pa.binary(),
        )
        yield sequences[batch].append_column(
            "texts", to_list_array(texts.view(pa.string()), counts[batch])
        )


def pack_sequences(
    documents: DataFrame,
    capacity: int = 2048,
    rules: SourceRules = SourceRules(),
    clusters: Sequence[str] = ("text", "doc_id"),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` words.

    Returns ``(sequence_id, n_words)`` plus the arrays ``doc_ids``, ``sources``, ``first_words``, ``lengths`` and
    ``texts``, with one element per chunk in sequence order.

    No sequence contains two chunks from the same duplicate cluster, meaning rows that match on any column in
    ``clusters`` (nulls never match). By default this separates identical texts, and separates a document from its
    excerpts produced by source mixing. Add a component id column to separate near-duplicates too. A null source is
    treated as a regular source.

    A document that fits is not split and its text is unchanged. Longer documents are split into full sequences
    plus a remainder, with words joined by single spaces. Texts with no words are skipped. Duplicate rows are
    each packed. Ties are broken by id, and the result does not depend on partitioning. Other columns are ignored
    regardless of name, and empty input produces no sequences.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one word")
    prefer_small_arrow_batches(documents.sparkSession)
    keys = F.array(
        *(F.when(F.isnotnull(name), F.xxhash64(F.lit(name), name)) for name in clusters)
    )
    rows = documents.select(
        "doc_id",
        "source",
        "text",
        F.array_compact(keys.cast("array<bigint>")).alias("clusters"),
    )
    types = dict(rows.dtypes)
    schema = f"""sequence_id bigint, n_words bigint, doc_ids array<{types["doc_id"]}>, sources array<{types["source"]}>,
        first_words array<bigint>, lengths array<bigint>, texts array<string>"""
    return map_blocks(
        rows,
        partial(_pack_block, capacity=capacity, rules=rules),
        schema,
        block_rows,
        _BLOCK_BYTES,
    )
