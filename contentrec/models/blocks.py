"""Distributed training of models with per-term parameters over a vocabulary of any size.

Documents are hash-partitioned into blocks of bounded size, each holding parameters only for its own terms. In each
round, a block trains on its documents and emits an update vector per term; it starts the next round with those terms'
updates summed across all blocks. Neither the tasks nor the driver ever hold the full vocabulary. Every round is
checkpointed, so losing an executor costs at most its share of one round.

When blocks outnumber cores, a bounded group of blocks may share a task. The group exchanges data as a single block,
so a term shared by its members is shuffled only once. Each block still trains independently from the same sums.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.batches import (
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    matrix_to_list_array,
    sum_per_list,
)
from contentrec.operators.exchange import (
    ANSWERS,
    BUNDLES,
    Exchange,
    MaterializedGroups,
    compress,
    group_round_robin,
    decompress,
    decode_responses,
)
from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources.scratch import Workspace, materialize

WORDS_PER_BLOCK = 2**20

_MIN_BLOCKS = 4
_WORDS_PER_DOCUMENT = 16
# Before the first round, a term's sums are its block count, document frequency and occurrence count.
_FREQUENCIES_DTYPE = np.dtype((np.float64, (3,)))
_CHECKPOINT_SCHEMA = f"{BUNDLES}, member bigint, report array<double>"
_REPORT_TYPE = pa.list_(pa.float64())
# Sentinel shard id for a block's initial snapshot. Later checkpoints store only the delta from it.
_START = -1
_STATE_COLUMNS = ["block", "shard", "values", "member"]


def term_keys(terms: pa.Array) -> pa.Array:
    """Return a 64-bit hash of each term."""
    return pa.array(
        pd.util.hash_array(terms.to_numpy(zero_copy_only=False), categorize=False).view(
            np.int64
        )
    )


def seeded_vectors(keys: np.ndarray, width: int) -> np.ndarray:
    """Generate ``width`` pseudo-random values between -0.5 and 0.5 per key, deterministic across tasks."""
    hashes = pd.util.hash_array((keys[:, None] + np.arange(width)).ravel()).view(
        np.int64
    )
    return (hashes / 2.0**64).astype(np.float32).reshape(len(keys), width)


@dataclass
class Block:
    """A partition of documents sorted by id. ``words`` holds indices into ``terms``, concatenated across documents.

    ``common`` holds the indices of the synthetic terms shared by all blocks, and ``memory`` is model-specific state.
    After the last round, ``is_first`` flags the terms whose model rows this block is responsible for writing.
    """

    number: int
    documents: pa.Table
    terms: pa.Array
    keys: np.ndarray
    words: np.ndarray
    lengths: np.ndarray
    common: np.ndarray
    memory: dict = field(default_factory=dict)
    is_first: np.ndarray | None = None
    start: dict = field(default_factory=dict)

    @classmethod
    def of(
        cls, number: int, documents: pa.Table, shared_terms: Sequence[str] = ()
    ) -> "Block":
        """Build a block from rows with ``doc_id`` and ``words``."""
        documents = documents.sort_by("doc_id")
        words, lengths = flatten_lists(documents["words"])
        encoded = pa.concat_arrays(
            [words, pa.array(shared_terms, words.type)]
        ).dictionary_encode()
        keys, first_idx, inverse = np.unique(
            term_keys(encoded.dictionary), return_index=True, return_inverse=True
        )
        word_ids, shared_ids = np.split(
            inverse.astype(np.int32)[encoded.indices.to_numpy()], [len(words)]
        )
        return cls(
            number,
            documents.drop_columns("words"),
            encoded.dictionary.take(first_idx),
            keys,
            word_ids,
            lengths,
            shared_ids,
        )

    @classmethod
    def restored(cls, snapshot: pa.Scalar, delta: pa.Scalar) -> "Block":
        """Restore a block from its initial snapshot and latest delta, both produced by :meth:`changes`."""
        snapshot, delta = (
            pickle.loads(decompress(payload.as_buffer()))
            for payload in (snapshot, delta)
        )
        for state in (snapshot, delta):
            if "words" in state:
                state["words"] = np.stack(state["words"], axis=1).view(np.int32).ravel()
        state = snapshot | delta
        return cls(**state, keys=term_keys(state["terms"]).to_numpy(), start=snapshot)

    def changes(self) -> bytes:
        """Serialise ``memory`` and any fields replaced since the ``start`` snapshot."""
        fields = ("number", "documents", "terms", "words", "lengths", "common")
        state = {
            name: getattr(self, name)
            for name in fields
            if getattr(self, name) is not self.start.get(name)
        }
        if "words" in state:
            # Byte-shuffle the indices so that their zero high bytes compress well.
            state["words"] = self.words.view(np.uint8).reshape(-1, 4).T.copy()
        return compress(
            pickle.dumps(state | {"memory": self.memory}, pickle.HIGHEST_PROTOCOL)
        )

    def frequencies(self) -> np.ndarray:
        """Return each term's block count (always 1), document frequency and occurrence count."""
        num_terms = len(self.keys)
        doc_terms = np.unique(
            get_parent_indices(self.lengths) * num_terms + self.words,
            return_counts=True,
        )[0] % max(num_terms, 1)
        return np.column_stack(
            [
                np.ones(num_terms),
                *(
                    np.bincount(ids, minlength=num_terms)
                    for ids in (doc_terms, self.words)
                ),
            ]
        )

    def keep_terms(self, term_mask: np.ndarray) -> np.ndarray:
        """Filter terms and their occurrences by ``term_mask``, always keeping shared terms. Return the applied mask."""
        term_mask = term_mask.copy()
        term_mask[self.common] = True
        new_ids = np.cumsum(term_mask, dtype=np.int32) - 1
        word_mask = term_mask[self.words]
        self.terms, self.keys, self.common = (
            self.terms.filter(term_mask),
            self.keys[term_mask],
            new_ids[self.common],
        )
        self.words, self.lengths = new_ids[self.words[word_mask]], np.diff(
            lengths_to_offsets(word_mask)[lengths_to_offsets(self.lengths)]
        )
        return term_mask

    def sums(self, rows: np.ndarray) -> np.ndarray:
        """Sum the per-term vectors in ``rows`` over all word occurrences in each document."""
        columns = rows.T.astype(np.float64, "C")
        return np.column_stack(
            [sum_per_list(column[self.words], self.lengths) for column in columns]
        )


# Maps a block and its per-term model parameters to one output vector per document.
BlockTransform = Callable[[Block, np.ndarray], np.ndarray]


def _described(describe: BlockTransform, block: Block, rows: np.ndarray) -> pa.Table:
    return pa.table(
        {
            "doc_id": block.documents["doc_id"],
            "values": matrix_to_list_array(describe(block, rows)),
        }
    )


# Blocks that share a task, each paired with a matrix that has one row per term.
_BlockGroup = Iterable[tuple[Block, np.ndarray]]


def _union_keys(*keys: np.ndarray) -> np.ndarray:
    return np.unique(np.concatenate(keys), return_counts=True)[0]


def _serialise_group(team: _BlockGroup, exchange: Exchange) -> pa.Table:
    """Serialise each block's state, along with exchange bundles of the group's updates summed by term."""
    states, keys, totals = [], None, None
    for block, updates in team:
        group_id = block.number % exchange.blocks
        report = pa.array([block.memory.pop("report", [])], _REPORT_TYPE)
        states.append(
            {
                "block": [group_id],
                "member": [block.number],
                "values": [block.changes()],
                "report": report,
            }
        )
        if keys is None:
            keys, totals = block.keys, updates
            continue
        merged_keys = _union_keys(keys, block.keys)
        merged_totals = np.zeros((len(merged_keys), updates.shape[1]), updates.dtype)
        merged_totals[np.searchsorted(merged_keys, keys)] = totals
        merged_totals[np.searchsorted(merged_keys, block.keys)] += updates
        keys, totals = merged_keys, merged_totals
    return pa.concat_tables(
        [*map(pa.table, states), exchange.bundles(group_id, keys, totals)],
        promote_options="default",
    )


def _restore_group(states: pa.Table, sums: np.ndarray) -> _BlockGroup:
    """Restore a group from each block's snapshot and delta, optionally followed by per-term first-sender flags."""
    states = states.sort_by([("member", "ascending"), ("shard", "ascending")])
    num_state_rows = len(states) - states["member"].null_count
    blocks = [
        Block.restored(*states["values"][i : i + 2])
        for i in range(0, num_state_rows, 2)
    ]
    keys = _union_keys(*(block.keys for block in blocks))
    is_first = (
        decode_responses(states[num_state_rows:], bool).copy()
        if num_state_rows < len(states)
        else np.zeros(len(keys), bool)
    )
    for block in blocks:
        indices = np.searchsorted(keys, block.keys)
        block.is_first, is_first[indices] = is_first[indices], False
        yield block, sums[indices]


def _apply_per_block(
    result: Callable[[Block, np.ndarray], pa.Table], team: _BlockGroup
) -> pa.Table:
    return pa.concat_tables([result(block, rows) for block, rows in team])


class FitResult(NamedTuple):
    """A fitted ``model`` as ``(term, values)``, and its training ``documents`` transformed to ``(doc_id, values)``."""

    model: DataFrame
    documents: DataFrame


class TermBlocks:
    """Training blocks for materialized documents with ``doc_id`` and ``words``, valid while the workspace is open.

    Running a round in a single pass keeps four copies of the exchanged data on disk. Splitting it into up to
    ``max_waves`` waves, each of which uses all cores and releases its input, needs little more than one copy. The
    blocks are assigned to ``count`` groups of up to ``max_group_size`` blocks each.
    """

    def __init__(
        self,
        documents: DataFrame,
        workspace: Workspace,
        shared_terms: Sequence[str] = (),
        max_waves: int = 1,
        max_group_size: int = 1,
    ):
        self.documents, self.words = (
            documents.agg(F.count("*"), F.sum(F.size("words"))).fillna(0).first()
        )
        num_blocks = max(
            _MIN_BLOCKS,
            math.ceil(
                (self.words + _WORDS_PER_DOCUMENT * self.documents) / WORDS_PER_BLOCK
            ),
        )
        num_cores = documents.sparkSession.sparkContext.defaultParallelism
        self.count = min(
            num_blocks, num_cores * math.ceil(num_blocks / num_cores / max_group_size)
        )
        self.id_type = dict(documents.dtypes)["doc_id"]
        self._work = workspace
        self._starts = None
        self._resident: MaterializedGroups | None = None
        self._exchange = exchange = Exchange(
            self.count, shards=self.count, compressed=True
        )
        self._wave_size = num_cores * math.ceil(self.count / num_cores / max_waves)
        self._waves = (
            math.ceil(self.count / self._wave_size)
            if self.count >= 2 * num_cores
            else 1
        )

        def init_group(rows: pa.Table) -> pa.Table:
            row_block_ids = rows["member"].to_numpy()
            group_docs = rows.drop_columns(["block", "member", "task"])
            block_ids = np.unique(row_block_ids)
            blocks = [
                Block.of(
                    number, group_docs.filter(row_block_ids == number), shared_terms
                )
                for number in block_ids.tolist()
            ]
            snapshots = {
                "block": block_ids % exchange.blocks,
                "shard": [_START] * len(blocks),
                "member": block_ids,
            }
            snapshots = pa.table(
                snapshots | {"values": [block.changes() for block in blocks]}
            )
            for block in blocks:
                block.start = dict(vars(block))
            checkpoint = _serialise_group(
                ((block, block.frequencies()) for block in blocks), exchange
            )
            return pa.concat_tables([snapshots, checkpoint], promote_options="default")

        block_id = F.pmod(F.xxhash64("doc_id"), F.lit(num_blocks))
        assigned_docs = documents.withColumns(
            {"member": block_id, "block": block_id % self.count}
        )
        self._write(
            [
                group_round_robin(assigned_docs, "block", self.count).applyInArrow(
                    init_group, _CHECKPOINT_SCHEMA
                )
            ],
            _FREQUENCIES_DTYPE,
        )

    def settle(self) -> None:
        """Materialize the blocks' text by group to avoid shuffling it every round. Worthwhile for three or more rounds."""
        if self._waves > 1:
            raise ValueError("blocks that train in waves cannot be settled")
        self._resident = MaterializedGroups(
            self._starts.select(*_STATE_COLUMNS), "block", self.count, self._work
        )
        self._parts.release(self._waves + 1)

    def _wave_of(self, number: str) -> Column:
        return F.least(F.floor(F.col(number) / self._wave_size), F.lit(self._waves - 1))

    def _write(self, waves: Iterable[DataFrame], update_dtype: np.dtype) -> None:
        """Write a checkpoint: bundles partitioned by their shard's wave, then one partition each for deltas and snapshots."""
        partitions = self._work.parts(_CHECKPOINT_SCHEMA, self._waves + 2)
        shard = F.col("shard")
        state_partition = F.when(F.isnull(shard), self._waves).when(
            shard == _START, self._waves + 1
        )
        for wave_df in waves:
            partitions.append(
                wave_df, F.coalesce(state_partition, self._wave_of("shard"))
            )
        if self._starts is None:
            self._starts = partitions.read(self._waves + 1)
        self._parts, self._written, self._sent = (
            partitions,
            partitions.read(self._waves),
            update_dtype,
        )
        self._states = self._written.select(*_STATE_COLUMNS)
        self._bundles = partitions.read(*range(self._waves))

    def _summed_waves(
        self, group_fn: Callable, schema: str, states: DataFrame
    ) -> Iterator[DataFrame]:
        """Apply ``group_fn`` to the last round's sums one wave at a time, releasing that round's checkpoint.

        Each wave must be materialized before the next one is requested.
        """
        exchange = self._exchange
        partitions = self._parts
        dtype = self._sent
        if self._waves == 1:
            yield self._answered(
                exchange.summed(self._bundles, dtype), dtype, group_fn, schema, states
            )
            partitions.release(0)
        else:
            responses = self._work.parts(ANSWERS, self._waves)
            for wave in range(self._waves):
                responses.append(
                    exchange.summed(partitions.read(wave), dtype),
                    self._wave_of("block"),
                )
                partitions.release(wave)
            for wave in range(self._waves):
                yield self._answered(
                    responses.read(wave), dtype, group_fn, schema, states, wave
                )
                responses.release(wave)
        partitions.release(self._waves)

    def _answered(
        self,
        responses: DataFrame,
        dtype: np.dtype,
        group_fn: Callable,
        schema: str,
        states: DataFrame,
        wave: int = -1,
    ) -> DataFrame:
        exchange = self._exchange
        wave_filter = self._wave_of("block") == wave if wave >= 0 else F.lit(True)

        def process_group(
            group_states: pa.Table, group_responses: pa.Table
        ) -> pa.Table:
            return group_fn(
                _restore_group(
                    group_states,
                    decode_responses(exchange.opened(group_responses), dtype),
                )
            )

        def process_materialized_group(
            snapshots: pa.Table, incoming: pa.Table
        ) -> pa.Table:
            deltas = incoming.filter(incoming["is_answer"].is_null())
            group_responses = incoming.filter(incoming["is_answer"].is_valid())
            state_tables = [
                table.select(_STATE_COLUMNS) for table in (snapshots, deltas)
            ]
            return process_group(
                pa.concat_tables(state_tables, promote_options="default"),
                group_responses,
            )

        if self._resident:
            incoming = states.unionByName(
                responses.withColumn("is_answer", F.lit(True)), allowMissingColumns=True
            )
            return self._resident.meet(incoming, process_materialized_group, schema)
        states = states.union(self._starts.select(*_STATE_COLUMNS)).where(wave_filter)
        states, responses = (
            group_round_robin(df, "block", self.count) for df in (states, responses)
        )
        return states.cogroup(responses).applyInArrow(process_group, schema)

    def results(
        self, result: Callable[[Block, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Materialize ``result(block, sums)`` for each block using the last round's sums. This ends training."""
        first_sender_flags = self._work.table(
            self._exchange.first_senders(self._bundles)
        )
        states = self._states.unionByName(first_sender_flags, allowMissingColumns=True)
        waves = self._summed_waves(partial(_apply_per_block, result), schema, states)
        return reduce(DataFrame.union, map(materialize, waves))

    def once_per_term(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by ``term``. Expects only the rows that blocks emit for their ``is_first`` terms."""
        return rows if self._exchange.relays == 1 else rows.dropDuplicates(["term"])

    def advance(
        self,
        train_fn: Callable[[Block, np.ndarray], np.ndarray],
        width: int,
        dtype: type = np.float64,
    ) -> None:
        """Run one round. ``train_fn(block, sums)`` may mutate its block and returns ``width`` values per term."""
        exchange = self._exchange

        def train_group(team: _BlockGroup) -> pa.Table:
            return _serialise_group(
                ((block, train_fn(block, sums).astype(dtype)) for block, sums in team),
                exchange,
            )

        self._write(
            self._summed_waves(train_group, _CHECKPOINT_SCHEMA, self._states),
            np.dtype((dtype, (width,))),
        )

    def reports(self) -> np.ndarray:
        """Return the element-wise sum of the blocks' ``memory["report"]`` lists from the last round."""
        sums = (
            self._written.select(F.posexplode("report"))
            .groupBy("pos")
            .agg(F.sum("col"))
            .collect()
        )
        return np.array([total for _, total in sorted(sums)])

    def learned(
        self,
        finalise_fn: Callable[[Block, np.ndarray], np.ndarray],
        describe: BlockTransform,
    ) -> FitResult:
        """Materialize the term parameters from ``finalise_fn(block, sums)`` and the document vectors from ``describe``."""

        def build_outputs(block: Block, sums: np.ndarray) -> pa.Table:
            params = finalise_fn(block, sums).astype(np.float64)
            model = pa.table(
                {"term": block.terms, "values": matrix_to_list_array(params)}
            )
            model = model.filter(block.is_first & params.any(axis=1))
            return pa.concat_tables(
                [model, _described(describe, block, params)], promote_options="default"
            )

        outputs = self.results(
            build_outputs, f"term string, values array<double>, doc_id {self.id_type}"
        )
        model = self.once_per_term(outputs.dropna(subset="term")).drop("doc_id")
        return FitResult(
            model, outputs.where(F.isnull("term")).select("doc_id", "values")
        )

    def under_model(
        self,
        model: DataFrame,
        width: int,
        result: Callable[[Block, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Look up each block's terms in a ``(term, values)`` model table and apply ``result(block, rows)``.

        Terms missing from the model get a zero vector of length ``width``.
        """
        dtype = np.dtype((np.float64, (width,)))
        key = F.arrow_udf(term_keys, "bigint")("term").alias("key")
        responses = self._exchange.looked_up(
            self._bundles, model.select(key, "values"), dtype
        )
        return self._answered(
            responses, dtype, partial(_apply_per_block, result), schema, self._states
        )


def transform_documents(
    model: DataFrame, width: int, describe: BlockTransform, documents: DataFrame
) -> DataFrame:
    """Apply a model, without updating it, to documents with ``words`` and materialize ``(doc_id, values)``."""
    with Workspace(documents.sparkSession) as workspace, prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        blocks = TermBlocks(workspace.table(documents), workspace)
        schema = f"doc_id {blocks.id_type}, values array<double>"
        return materialize(
            blocks.under_model(model, width, partial(_described, describe), schema)
        )
