"""Sequence packing of tokenized documents for multiple context sizes (based on Yao et al., 2025).

Each chunk is assigned to the tier of the smallest context window that fits it. Starting with the largest window,
each tier is packed best-fit decreasing and its gaps are filled from the smaller tiers; the remaining chunks are
packed into their own, cheaper windows. Sequences with the same window and similar attention cost are then grouped
into training steps to avoid straggler replicas.

Documents are partitioned into blocks of bounded size, and each task tokenizes and packs one block at a time. As a
result, text is shuffled once and token ids are never shuffled.
"""

from bisect import bisect_left, bisect_right, insort
from collections import deque
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from contentrec.llm.blocks import Block, map_blocks
from contentrec.llm.settings import prefer_small_arrow_batches
from contentrec.llm.token_ids import Encoder, read_tokenizer

WINDOWS = (128, 512, 2048)
BLOCK_BYTES = 16 * 2**20
BYTES_PER_ID = 4

_BLOCK_ROWS = 2**16
_SEQUENCES_PER_BATCH = 256
_GET_LENGTH = attrgetter("length")


class Chunk(NamedTuple):
    """A slice of ``length`` tokens from a document, beginning at offset ``start``."""

    length: int
    document: int
    start: int


def _total_length(sequence: list[Chunk]) -> int:
    return sum(map(_GET_LENGTH, sequence))


def _pack_best_fit_decreasing(chunks: list[Chunk], window: int) -> list[list[Chunk]]:
    """Place each chunk, longest first, into the fullest sequence with enough remaining capacity."""
    sequences, capacities = [], []
    for chunk in reversed(chunks):
        best_fit = bisect_left(capacities, (chunk.length, 0))
        capacity, sequence_idx = (
            capacities.pop(best_fit)
            if best_fit < len(capacities)
            else (window, len(sequences))
        )
        if sequence_idx == len(sequences):
            sequences.append([])
        sequences[sequence_idx].append(chunk)
        insort(capacities, (capacity - chunk.length, sequence_idx))
    return sequences


def _fill_gaps(
    sequences: list[list[Chunk]], window: int, shorter_chunks: list[Chunk]
) -> None:
    """Move the longest whole chunks that fit into each gap from ``shorter_chunks``, which must be sorted by length."""
    for sequence in sequences:
        capacity = window - _total_length(sequence)
        while num_fitting := bisect_right(shorter_chunks, capacity, key=_GET_LENGTH):
            sequence.append(shorter_chunks.pop(num_fitting - 1))
            capacity -= sequence[-1].length


def _split_to_fill_gaps(
    sequences: list[list[Chunk]], window: int, shorter_chunks: list[Chunk]
) -> Iterator[list[Chunk]]:
    """Fill remaining gaps by splitting the shortest unplaced chunk, falling back to the least full sequence."""
    pending = deque(sorted(sequences, key=_total_length, reverse=True))
    while pending:
        sequence = pending.popleft()
        while (capacity := window - _total_length(sequence)) and (
            shorter_chunks or pending
        ):
            source_chunks = shorter_chunks or pending[-1]
            chunk = source_chunks[0]
            remainder = max(source_chunks[0].length - capacity, 0)
            sequence.append(
                Chunk(chunk.length - remainder, chunk.document, chunk.start + remainder)
            )
            source_chunks[:1] = [chunk._replace(length=remainder)] if remainder else []
            if pending and not pending[-1]:
                pending.pop()
        yield sequence


def pack_tiers(
    doc_lengths: Sequence[int], windows: Sequence[int], cut_to_fill: bool
) -> list[list[Chunk]]:
    """Pack documents of the given lengths into sequences. ``windows`` must be in ascending order."""
    longest, sequences = windows[-1], []
    starts = (
        (doc_idx, start)
        for doc_idx, length in enumerate(doc_lengths)
        for start in range(0, length, longest)
    )
    unplaced = sorted(
        Chunk(min(doc_lengths[doc_idx] - start, longest), doc_idx, start)
        for doc_idx, start in starts
    )
    for window, next_window in reversed(list(zip(windows, [0, *windows]))):
        boundary = bisect_right(unplaced, next_window, key=_GET_LENGTH)
        tier = _pack_best_fit_decreasing(unplaced[boundary:], window)
        unplaced = unplaced[:boundary]
        _fill_gaps(tier, window, unplaced)
        sequences.extend(
            _split_to_fill_gaps(tier, window, unplaced) if cut_to_fill else tier
        )
    return sequences


def balance_steps(
    window_sizes: np.ndarray, costs: np.ndarray, replicas: int, longest: int
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a step and a replica. Each step gives every replica ``longest`` tokens of one window size.

    Within a tier, sequences are sorted by descending cost and assigned round-robin, reversing direction each round.
    """
    step, replica = np.full((2, len(window_sizes)), -1)
    for size in np.unique(window_sizes):
        tier = np.flatnonzero(window_sizes == size)
        tier = tier[np.argsort(-costs[tier], kind="stable")]
        tier_step, position = np.divmod(
            np.arange(len(tier)), replicas * (longest // size)
        )
        round_idx, rank = np.divmod(position, replicas)
        step[tier], replica[tier] = step.max() + 1 + tier_step, np.where(
            round_idx % 2, replicas - 1 - rank, rank
        )
    return step, replica


def _build_sequence_columns(
    sequences: list[list[Chunk]],
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
) -> dict:
    """Build the ``n_tokens``, ``pieces`` and ``token_ids`` columns for a batch of sequences."""
    length, doc_idx, start = np.array(
        [chunk for sequence in sequences for chunk in sequence]
    ).T
    chunk_counts, n_tokens = (
        np.array(list(map(size_fn, sequences))) for size_fn in (len, _total_length)
    )
    chunk_columns = {
        "doc_id": doc_ids.take(doc_idx),
        "start": start,
        "length": length,
        "doc_tokens": doc_lengths[doc_idx],
        "offset": lengths_to_offsets(length)[:-1]
        - np.repeat(lengths_to_offsets(n_tokens)[:-1], chunk_counts),
    }
    return {
        "n_tokens": n_tokens,
        "pieces": to_list_array(
            pa.record_batch(chunk_columns).to_struct_array(), chunk_counts
        ),
        "token_ids": to_binary_array(
            token_ids[
                concat_ranges(lengths_to_offsets(doc_lengths)[doc_idx] + start, length)
            ].astype("<u4"),
            n_tokens,
        ),
    }


def pack_tiered_sequences(
    documents: DataFrame,
    end_id: int,
    tokenizer: str | None = None,
    windows: Sequence[int] = WINDOWS,
    replicas: int = 8,
    cut_to_fill: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Pack documents into ``(sequence_id, window, step, replica, attention_cost, n_tokens, pieces, token_ids)``.

    Each document's ``text`` is encoded with the ``tokenizer`` file and terminated with ``end_id``. Every token belongs
    to exactly one chunk ``(doc_id, start, length, doc_tokens, offset)`` in ``pieces``. ``token_ids`` stores a sequence's
    unpadded ids as little-endian uint32. ``window`` is the smallest of ``windows`` that fits the sequence, and
    ``attention_cost`` is the sum of its squared chunk lengths. In each ``step``, every replica gets enough sequences
    of one window size to fill the largest window; a block's last step for each window size may be incomplete.

    With ``cut_to_fill``, a few of the shortest documents are split to fill gaps too small for a whole document, so
    all but one sequence per block fill their window exactly. Otherwise, only documents that exceed the largest window
    are split, with no limit on their length.

    Null or empty text produces only ``end_id``. Rows with null or duplicate ids, and duplicate rows, are all packed.
    Ties are broken by id, and the result does not depend on partitioning. Other columns are ignored regardless of
    their names. Empty input produces no sequences.
    """
    windows = sorted(set(windows))
    if not windows or windows[0] < 1 or replicas < 1:
        raise ValueError("there must be a replica, and a window of at least one token")
    prefer_small_arrow_batches(documents.sparkSession)
    tokenizer_bc = documents.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer)}
    )

    def pack_block(block: Block) -> Iterator[pa.RecordBatch]:
        # Workers reuse a broadcast value across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = Encoder(tokenizer_bc.value["definition"])
        token_ids, doc_lengths = tokenizer_bc.value["encoder"].encode(
            block.rows["text"]
        )
        token_ids = np.insert(token_ids, np.cumsum(doc_lengths), end_id)
        doc_lengths = doc_lengths + 1
        sequences = pack_tiers(doc_lengths.tolist(), windows, cut_to_fill)
        doc_ids = block.rows["doc_id"].combine_chunks()
        window_sizes = np.take(
            windows, np.searchsorted(windows, list(map(_total_length, sequences)))
        )
        costs = np.array(
            [sum(chunk.length**2 for chunk in sequence) for sequence in sequences]
        )
        step, replica = balance_steps(window_sizes, costs, replicas, windows[-1])
        metadata = {
            "sequence_id": block.unique(np.arange(len(sequences))),
            "window": window_sizes,
        }
        metadata |= {
            "step": block.unique(step),
            "replica": replica,
            "attention_cost": costs,
        }
        for start in range(0, len(sequences), _SEQUENCES_PER_BATCH):
            batch = slice(start, start + _SEQUENCES_PER_BATCH)
            sequence_columns = _build_sequence_columns(
                sequences[batch], doc_ids, token_ids, doc_lengths
            )
            yield pa.record_batch(
                {name: column[batch] for name, column in metadata.items()}
                | sequence_columns
            )

    texts = documents.select("doc_id", F.col("text").cast("string"))
    chunk_fields = f"doc_id: {texts.dtypes[0][1]}, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint"
    schema = f"""sequence_id bigint, window bigint, step bigint, replica bigint, attention_cost bigint,
        n_tokens bigint, pieces array<struct<{chunk_fields}>>, token_ids binary"""
    return map_blocks(texts, pack_block, schema, _BLOCK_ROWS, block_bytes)
