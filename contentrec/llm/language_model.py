"""Text scoring with a hashed maximum-entropy language model.

Token probabilities are factored over a class hierarchy (after Goodman, 2001) with one leaf per word. Each decision
on the path is a softmax over hashed n-gram and skip-gram features of the exact preceding words, including rare ones.
Their suffixes provide additional backoff features.

Tokens are ASCII-lowercased words followed by one end token, and words are identified by a 64-bit hash. Texts are
tokenised once into integer blocks, and each block looks up its distinct words once in the global vocabulary table.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.batches import from_binary_array, lengths_to_offsets, concat_ranges
from contentrec.functions.lists import array_literal
from contentrec.llm.class_tree import (
    NUM_BANDS,
    NUM_CLASSES,
    NUM_SUFFIX_BUCKETS,
    PathDecisions,
    ClassTree,
    aligned_zeros,
    build_class_tree,
)
from contentrec.llm.settings import prefer_small_arrow_batches
from contentrec.llm.tallies import STRIPE_SCHEMA, sum_stripes, compute_task_stripes
from contentrec.llm.words import split_words, hash_strings, iter_text_batches
from contentrec.operators import exchange
from contentrec.operators.skew import rank_within
from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources.scratch import PartitionedScratchTable, Workspace, materialize

PSEUDO_COUNT = 0.1
END_TOKEN = b""

# Token lookback distances for each feature: a bigram, a trigram and two skip bigrams.
FEATURES = ((1,), (1, 2), (2,), (3,))
# Backoff features use only suffixes, which are informative even for out-of-vocabulary words.
BACKOFF_FEATURES = ((1,), (1, 2))
SUFFIX_BYTES = 3
CONTEXT_HASH_MULTIPLIER = 0x9E3779B1

_MIN_TABLE_BITS = 14
_LEARNING_RATE = 0.7
_DAMPING = 5.0
_WEIGHTS_PER_GRADIENT_TOKEN = 4
_MAX_TOKENS_PER_GRADIENT = 2**23
_BLOCKS_PER_SHARD = 8
# Output partitions of an update: the accumulated errors and the weight step.
_EVIDENCE, _STEP = 0, 1
_WORD_STATS_DTYPE = np.dtype([("ending", np.uint8), ("count", np.uint32)])
_LEAF_AND_COUNT_DTYPE = np.dtype((np.int64, (2,)))


class TrainingSettings(NamedTuple):
    """Training hyperparameters.

    Texts are hash-partitioned into ``updates`` mini-batches. For each, the executors sum the gradient and the
    weights take a step scaled by the accumulated errors. Features are hashed into ``2 ** table_bits`` weights
    regardless of corpus size, and a task needs 14 bytes per weight. ``block_bytes`` is the amount of text tokenised
    at once. Like the input partitioning, it affects only floating-point rounding.
    """

    updates: int = 4
    table_bits: int = 23
    block_bytes: int = 3 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` is the full ``(word, count, leaf)`` vocabulary; other fields have bounded size."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    tree: ClassTree
    weights: np.ndarray


def _split_parts_into_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.Table]:
    """Group a task's rows into blocks of bounded size, each with a single ``part`` value."""
    buffers = defaultdict(list)
    for batch in iter_text_batches(batches, block_bytes // 4 + 1):
        for part in batch["part"].unique():
            buffers[part].append(batch.filter(pc.equal(batch["part"], part)))
            if sum(rows.nbytes for rows in buffers[part]) >= block_bytes:
                yield pa.Table.from_batches(buffers.pop(part))
    yield from map(pa.Table.from_batches, buffers.values())


def _tokenised(
    rows: pa.Table, is_training: bool
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Tokenise a block. Return its state, sorted distinct word hashes, and their suffix buckets and training counts."""
    words = split_words(rows["text"].combine_chunks(), lower=True)
    vocabulary = pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])])
    keys, first_indices, inverse = np.unique(
        hash_strings(vocabulary).view(np.int64), return_index=True, return_inverse=True
    )
    token_ids = inverse.astype(np.uint32)[
        np.insert(words.ids, np.cumsum(words.counts), len(words.vocabulary))
    ]
    suffixes = pc.binary_slice(vocabulary, -SUFFIX_BYTES).dictionary_encode()
    suffix_hashes = hash_strings(suffixes.dictionary).astype(np.uint16)[
        suffixes.indices.to_numpy()[first_indices]
    ]
    stats = np.zeros(len(keys), _WORD_STATS_DTYPE)
    stats["ending"], stats["count"] = (
        suffix_hashes % NUM_SUFFIX_BUCKETS,
        np.bincount(token_ids) * is_training,
    )
    state = {
        "doc_ids": rows["doc_id"].combine_chunks(),
        "lengths": words.counts + 1,
        "words": keys.astype(np.uint32),
    }
    # Store token ids as separate byte planes so that their zero high bytes compress well.
    return (
        state
        | {
            "endings": suffix_hashes,
            "places": token_ids.view(np.uint8).reshape(-1, 4).T.copy(),
        },
        keys,
        stats,
    )


class _TokenBlock:
    """A deserialized block of tokens within a task, with the leaf and count of each distinct word."""

    def __init__(self, state: pa.Scalar, lookup_results: pa.Scalar):
        self._state = exchange.deserialize_state(state)
        self.doc_ids, self.lengths = self._state["doc_ids"], self._state["lengths"]
        self.places = (
            np.stack(self._state.pop("places"), axis=1).view(np.uint32).ravel()
        )
        leaves, self.counts = from_binary_array(
            lookup_results.values, _LEAF_AND_COUNT_DTYPE
        )[0].T
        self._leaves = np.where(
            self.counts > 0,
            leaves,
            NUM_CLASSES + self._state["endings"] % NUM_SUFFIX_BUCKETS * NUM_BANDS,
        )

    def choices(self, tree: ClassTree) -> PathDecisions:
        """Build the tokens' path decisions, hashing each token's preceding context once per feature."""
        features = [("words", distances) for distances in FEATURES]
        features += [("endings", distances) for distances in BACKOFF_FEATURES]
        histories = np.empty((len(features), len(self.places)), np.uint32)
        starts = lengths_to_offsets(self.lengths)[:-1]
        for feature_id, (history, (state_key, distances)) in enumerate(
            zip(histories, features), 1
        ):
            hashes, history[:] = self._state[state_key][self.places], feature_id
            for lag in distances:
                lagged_hashes = np.roll(hashes, lag)
                lagged_hashes[concat_ranges(starts, np.minimum(self.lengths, lag))] = 0
                history += lagged_hashes
                history *= CONTEXT_HASH_MULTIPLIER
            history ^= history >> 16
        return PathDecisions(tree, self._leaves, self.places, histories)

    def per_text(self, token_values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.add.reduceat(token_values, lengths_to_offsets(self.lengths)[:-1])


def _iter_token_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_TokenBlock]:
    # A reused worker may still hold memory allocated during tokenisation.
    pa.default_memory_pool().release_unused()
    for batch in batches:
        yield from map(_TokenBlock, batch["values"], batch["answers"])


def _unpack_broadcast(broadcast_model: Broadcast) -> tuple[ClassTree, np.ndarray]:
    """Rebuild the tree and weights, broadcast as plain arrays so executors can load them without this package."""
    *tree_fields, weights = broadcast_model.value
    aligned_weights = aligned_zeros(len(weights), np.float32)
    aligned_weights[:] = weights
    return ClassTree(*tree_fields), aligned_weights


def _compute_stripe_updates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute a stripe's weight step and add the tasks' errors to its accumulated errors.

    Accumulated-error stripes are keyed by the bitwise complement of ``start``.
    """
    sums = sum_stripes(batches)
    start = max(max(sums), ~min(sums))
    accumulated_errors = np.float32(sums.get(~start, 0))
    gradient, errors = (
        sums[start].astype(np.float32).reshape(-1, 2).T
        if start in sums
        else (0 * accumulated_errors,) * 2
    )
    accumulated_errors = accumulated_errors + errors
    payloads = [
        (_LEARNING_RATE * gradient / (accumulated_errors + _DAMPING)).tobytes(),
        accumulated_errors.tobytes(),
    ]
    yield pa.record_batch(
        {
            "start": [start, ~start],
            "kind": [accumulated_errors.dtype.str] * 2,
            "numbers": payloads,
        }
    )


class _TokenizedCorpus:
    """Texts materialized as token blocks in ``updates + 1`` partitions. The last holds the non-training texts."""

    def __init__(
        self,
        documents: DataFrame,
        trains: Column,
        settings: TrainingSettings,
        workspace: Workspace,
    ):
        if settings.updates < 1 or not _MIN_TABLE_BITS <= settings.table_bits < 32:
            raise ValueError(
                f"a model needs an update, and from {_MIN_TABLE_BITS} to 31 table bits"
            )
        prefer_small_arrow_batches(documents.sparkSession)
        (updates, _, block_bytes), self.context = (
            settings,
            documents.sparkSession.sparkContext,
        )
        part = F.when(trains, F.pmod(F.xxhash64("text"), F.lit(updates))).otherwise(
            updates
        )
        texts_df = documents.select("doc_id", "text", part.alias("part"))
        num_blocks = math.ceil(
            (texts_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
        )
        word_exchange = exchange.Exchange(
            num_blocks,
            max(
                self.context.defaultParallelism,
                math.ceil(num_blocks / _BLOCKS_PER_SHARD),
            ),
        )

        def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            first_block_index = TaskContext.get().partitionId() << 24
            for block_index, rows in enumerate(
                _split_parts_into_blocks(batches, block_bytes), first_block_index
            ):
                part = rows["part"][0].as_py()
                block_id, (state, keys, stats) = block_index * (
                    updates + 1
                ) + part, _tokenised(rows, part < updates)
                yield from exchange.serialize_state(block_id, state).to_batches()
                yield from word_exchange.bundles(block_id, keys, stats).to_batches()

        self.settings = settings
        self.work = workspace
        self.words = word_exchange
        self.id_type = texts_df.dtypes[0][1]
        # Partition block states by part, and write all bundles to one extra partition at the end.
        partition_id = F.when(
            F.isnull("shard"), F.col("block") % (updates + 1)
        ).otherwise(updates + 1)
        self._tokenised = workspace.parts(exchange.BUNDLES, updates + 2)
        self._tokenised.append(
            texts_df.mapInArrow(tokenise, exchange.BUNDLES), partition_id
        )
        self.bundles = self._tokenised.read(updates + 1)

    def _word_counts(self) -> tuple[DataFrame, np.ndarray, np.ndarray]:
        """Return the training vocabulary as ``(word, count, leaf)``, and the word and token counts per class."""

        def count_words(shard: pa.Table) -> pa.Table:
            keys = from_binary_array(shard["keys"], np.int64)[0]
            stats = from_binary_array(shard["values"], _WORD_STATS_DTYPE)[0]
            words, counts, inverse = exchange.sums_by_key(
                keys, stats["count"].astype(np.int64)
            )
            suffix_buckets = np.empty_like(counts)
            suffix_buckets[inverse] = stats["ending"]
            return pa.table(
                {"word": words, "ending": suffix_buckets, "count": counts}
            ).filter(counts > 0)

        counts_df = self.words.by_relay(self.bundles).applyInArrow(
            count_words, "word bigint, ending bigint, count bigint"
        )
        if self.words.relays > 1:
            counts_df = counts_df.groupBy("word", "ending").agg(
                F.sum("count").alias("count")
            )
        vocab_df = self.work.table(
            counts_df.withColumn(
                "class", F.col("ending") * NUM_BANDS + F.length(F.bin("count"))
            )
        )
        class_sizes = np.zeros((2, NUM_CLASSES), np.int64)
        for class_id, *totals in (
            vocab_df.groupBy("class").agg(F.count("*"), F.sum("count")).collect()
        ):
            class_sizes[:, class_id] = totals
        # Words are ranked globally in class order, so a word's index in its class is its rank plus a per-class offset.
        ranked_df = rank_within(vocab_df, [], ["class", F.desc("count"), "word"])
        class_offsets = array_literal(
            (class_sizes[0] - lengths_to_offsets(class_sizes[0])[:-1] - 1).tolist(),
            "bigint",
        )
        leaf_index = F.col("list_rank") + F.get(
            class_offsets, F.col("class").cast("int")
        )
        return (
            materialize(
                ranked_df.select(
                    "word",
                    "count",
                    (leaf_index * NUM_CLASSES + F.col("class")).alias("leaf"),
                )
            ),
            *class_sizes,
        )

    def parts(self, counts_df: DataFrame) -> list[DataFrame]:
        """Return each partition's blocks with their vocabulary lookup results in ``answers``. Call only once per corpus.

        The join runs once in small tasks and is materialized, so an update's few long tasks hold no sorted blocks.
        """
        lookup_df = counts_df.select(
            F.col("word").alias("key"), F.array("leaf", "count").alias("values")
        )
        num_parts = self.settings.updates + 1
        part_dfs = []
        lookup_results = self.work.parts(exchange.ANSWERS, num_parts)
        lookup_results.append(
            self.words.looked_up(self.bundles, lookup_df, _LEAF_AND_COUNT_DTYPE),
            F.col("block") % num_parts,
        )
        self._tokenised.release(num_parts)
        sorted_results = F.sort_array(F.collect_list(F.struct("shard", "values")))[
            "values"
        ].alias("answers")
        for part in range(num_parts):
            results_df = (
                lookup_results.read(part)
                .repartition("block")
                .groupBy("block")
                .agg(sorted_results)
            )
            blocks_df = self._tokenised.read(part).join(results_df, "block")
            part_dfs.append(self.work.table(blocks_df.select("values", "answers")))
            self._tokenised.release(part)
            lookup_results.release(part)
        return part_dfs

    def fit(self) -> tuple[LanguageModel, list[DataFrame]]:
        """Fit a model on the training texts and return it with all :meth:`parts` for its vocabulary."""
        (counts_df, words_per_class, tokens_per_class), (updates, table_bits, _) = (
            self._word_counts(),
            self.settings,
        )
        n_distinct = int(words_per_class.sum())
        n_tokens = int(tokens_per_class.sum())
        masses = tokens_per_class + PSEUDO_COUNT * words_per_class
        tree = build_class_tree(
            {class_id: mass for class_id, mass in enumerate(masses) if mass},
            PSEUDO_COUNT,
        )
        part_dfs = self.parts(counts_df)
        weights = np.zeros(2**table_bits, np.float32)
        optimizer_state = self.work.parts(STRIPE_SCHEMA, 1)

        # Each task emits a full gradient table, so give it enough tokens to amortize that, within float32 sum precision.
        efficient_tasks = math.ceil(
            n_tokens / updates * _WEIGHTS_PER_GRADIENT_TOKEN / len(weights)
        )
        min_tasks = math.ceil(n_tokens / updates / _MAX_TOKENS_PER_GRADIENT)
        num_tasks = max(
            1, min(efficient_tasks, self.context.defaultParallelism), min_tasks
        )
        for part_df in part_dfs[:updates]:
            optimizer_state = self._update(
                weights, optimizer_state, part_df.coalesce(num_tasks), tree
            )
        return (
            LanguageModel(
                counts_df, n_tokens, n_distinct, tree, weights.astype(np.float16)
            ),
            part_dfs,
        )

    def _update(
        self,
        weights: np.ndarray,
        prev_state: PartitionedScratchTable,
        blocks_df: DataFrame,
        tree: ClassTree,
    ) -> PartitionedScratchTable:
        """Apply one gradient step in place and write the new accumulated errors. Only the step is collected."""
        broadcast_model = self.context.broadcast((*tree, weights.astype(np.float16)))

        def accumulate_errors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            tree, weights = _unpack_broadcast(broadcast_model)
            errors = aligned_zeros(len(weights), np.complex64)
            for block in _iter_token_blocks(batches):
                block.choices(tree).add_errors(weights, errors)
            return errors.view(np.float32)

        stripes = compute_task_stripes(
            blocks_df, accumulate_errors, 2 * len(weights)
        ).union(prev_state.read(_EVIDENCE))
        stripes = stripes.withColumn(
            "stripe", F.greatest("start", F.bitwise_not("start"))
        ).groupBy("stripe")
        new_state = self.work.parts(STRIPE_SCHEMA, 2)
        new_state.append(
            stripes.applyInArrow(_compute_stripe_updates, STRIPE_SCHEMA),
            F.when(F.col("start") < 0, _EVIDENCE).otherwise(_STEP),
        )
        broadcast_model.destroy()
        prev_state.release(_EVIDENCE)
        for start, dtype, payload in zip(*new_state.read(_STEP).toArrow()):
            step = np.frombuffer(payload.as_buffer(), dtype.as_py())
            weights[start.as_py() // 2 :][: len(step)] += step
        new_state.release(_STEP)
        return new_state

    def scores(self, model: LanguageModel, part_dfs: list[DataFrame]) -> DataFrame:
        """Score all texts and materialize the results. Only one part has shuffle files at a time."""
        broadcast_model = self.context.broadcast((*model.tree, model.weights))
        smoothed_total = model.n_tokens + PSEUDO_COUNT * (model.n_distinct + 1)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            tree, weights = _unpack_broadcast(broadcast_model)
            for block in _iter_token_blocks(batches):
                yield pa.record_batch(
                    {
                        "doc_id": block.doc_ids,
                        "n_tokens": block.lengths,
                        "n_known": block.per_text(np.sign(block.counts)[block.places]),
                        "unigram_score": block.per_text(
                            np.log10((block.counts + PSEUDO_COUNT) / smoothed_total)[
                                block.places
                            ]
                        ),
                        "score": block.per_text(
                            block.choices(tree).log_chances(weights)
                        ),
                    }
                )

        schema = f"doc_id {self.id_type}, n_tokens bigint, n_known bigint, unigram_score double, score double"
        return reduce(
            DataFrame.union,
            [
                materialize(part_df.mapInArrow(score_batches, schema))
                for part_df in part_dfs
            ],
        )


def train_language_model(
    documents: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Build the vocabulary and fit the weights on every token in the ``text`` column.

    Null texts are treated as empty, and rows are not deduplicated. Empty input gives a model with an empty vocabulary.
    """
    with Workspace(documents.sparkSession) as workspace, prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        return _TokenizedCorpus(documents, F.lit(True), settings, workspace).fit()[0]


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, n_tokens, n_known, unigram_score, score)`` for every row, including null and duplicate ids.

    ``score`` is the log10 probability of the untruncated text. ``unigram_score`` is the same using only smoothed
    unigram counts, and ``n_known`` counts the tokens seen in training. A null or empty text is just the end token.
    Other columns are ignored regardless of name. Empty input gives empty output.
    """
    with Workspace(documents.sparkSession) as workspace, prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        corpus = _TokenizedCorpus(
            documents, F.lit(False), TrainingSettings(), workspace
        )
        return corpus.scores(model, corpus.parts(model.counts)[-1:])


def train_and_score(
    documents: DataFrame,
    trains: Column,
    settings: TrainingSettings = TrainingSettings(),
) -> tuple[LanguageModel, DataFrame]:
    """Train on the rows matching ``trains`` and score all rows, tokenising the texts only once."""
    with Workspace(documents.sparkSession) as workspace, prompt_shuffle_cleanup(
        documents.sparkSession
    ):
        corpus = _TokenizedCorpus(documents, trains, settings, workspace)
        model, part_dfs = corpus.fit()
        return model, corpus.scores(model, part_dfs)
