"""Inference for linear text models stored as ``(class_label, term, weight)`` tables.

A label's margin for a text is its bias plus the sum of its weights for the text's distinct terms.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_by_cost,
)
from contentrec.functions.lists import empty_if_null
from contentrec.functions.predictions import PREDICTIONS
from contentrec.operators.exchange import group_round_robin
from contentrec.operators.skew import join_lookup
from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources import schemas
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import read_table
from contentrec.sources.versions import get_latest_version

BIAS = "<bias>"

# Models up to this size (about 100 MB) are broadcast to the executors. Larger models are joined to blocks of texts.
MAX_SHIPPED_WEIGHTS = 5_000_000
MAX_LABELS = 1_000_000

# Target number of terms plus predictions per block of texts.
ENTRIES_PER_BLOCK = 2**20

_NUMBERS_PER_STEP = 2**18


def read_weights(spark: SparkSession, location: str, model_name: str) -> DataFrame:
    """Read one model's weights from a table of pretrained weights or a training job's published output."""
    version = get_latest_version(spark, location)
    table = (
        version.read("weights")
        if version
        else read_table(spark, location, schemas.MODEL_WEIGHTS)
    )
    return table.filter(F.col("model_name") == model_name).select(
        "class_label", "term", "weight"
    )


def _input_features() -> Column:
    return F.array_append(F.array_distinct(empty_if_null("terms")), BIAS)


def compute_margins(
    documents: DataFrame, weights: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return ``(key, class_label, margin)`` for each label with a bias or a weight for any of the ``terms``."""
    doc_terms = documents.select(key, F.explode(_input_features()).alias("term"))
    matched = join_lookup(doc_terms, weights, ["term"], salt_by=[key])
    return matched.groupBy(key, "class_label").agg(F.sum("weight").alias("margin"))


def positive_margins(documents: DataFrame, weights: DataFrame) -> DataFrame:
    """Return the labels predicted positive by their one-vs-rest classifiers."""
    return compute_margins(documents, weights).filter(F.col("margin") > 0)


def _format_predictions(
    labels: pa.Array, top_indices: np.ndarray, scores: np.ndarray
) -> pa.Array:
    entries = pa.StructArray.from_arrays(
        [labels.take(top_indices.ravel()), scores.ravel()], ["class_label", "score"]
    )
    return to_list_array(entries, np.full(*top_indices.shape))


class _SparseWeightMatrix(NamedTuple):
    """A row-major sparse weight matrix with one column per label."""

    lengths: np.ndarray
    label: np.ndarray
    weight: np.ndarray

    def best_labels(
        self, row_idx: np.ndarray, row_counts: np.ndarray, labels: pa.Array, k: int
    ) -> Iterator[pa.Array]:
        """Sum each text's selected rows and yield its top ``k`` labels with softmax scores, in chunks of texts."""
        row_offsets = lengths_to_offsets(self.lengths)
        text_offsets = lengths_to_offsets(row_counts)
        text_idx = get_parent_indices(row_counts)
        num_labels, k = len(labels), min(k, len(labels))
        if not k or not len(row_counts):
            yield _format_predictions(
                labels, np.empty((len(row_counts), k), np.int64), np.empty(0)
            )
            return
        cost = (
            np.bincount(text_idx, self.lengths[row_idx], len(row_counts)) + num_labels
        )
        for chunk in slice_by_cost(cost, _NUMBERS_PER_STEP):
            span = slice(text_offsets[chunk.start], text_offsets[chunk.stop])
            lengths = self.lengths[row_idx[span]]
            entry_idx = concat_ranges(row_offsets[row_idx[span]], lengths)
            cell_idx = (
                np.repeat((text_idx[span] - chunk.start) * num_labels, lengths)
                + self.label[entry_idx]
            )
            margins = np.bincount(
                cell_idx,
                self.weight[entry_idx],
                (chunk.stop - chunk.start) * num_labels,
            ).reshape(-1, num_labels)
            top_indices = np.argsort(-margins, axis=1, kind="stable")[:, :k]
            exp_margins = np.exp(margins - margins.max(axis=1, keepdims=True))
            yield _format_predictions(
                labels,
                top_indices,
                np.take_along_axis(exp_margins, top_indices, axis=1)
                / exp_margins.sum(axis=1, keepdims=True),
            )

    def best_for_terms(
        self, term_lists: pa.Array, vocabulary: pa.Array, labels: pa.Array, k: int
    ) -> Iterator[pa.Array]:
        """Apply :meth:`best_labels` to term lists, using each term's position in ``vocabulary`` as its row index."""
        terms, lengths = flatten_lists(term_lists)
        row_idx = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        row_counts = np.bincount(
            get_parent_indices(lengths)[row_idx >= 0], minlength=len(lengths)
        )
        return self.best_labels(row_idx[row_idx >= 0], row_counts, labels, k)


class LinearModel:
    """A multi-class model that ranks its labels by margin, then by name, and scores them by softmax."""

    def __init__(
        self, weights: DataFrame, max_shipped_weights: int = MAX_SHIPPED_WEIGHTS
    ):
        self._weights = weights
        self._shipped = None
        broadcast = weights.sparkSession.sparkContext.broadcast
        if weights.count() <= max_shipped_weights:
            table = weights.toArrow().sort_by("term")
            labels = pc.unique(table["class_label"]).sort()
            term_counts = pc.value_counts(table["term"])
            label_idx = pc.index_in(table["class_label"], labels).to_numpy()
            matrix = (
                term_counts.field("counts").to_numpy(),
                label_idx,
                table["weight"].to_numpy(),
            )
            self._shipped = broadcast((term_counts.field("values"), matrix))
        else:
            distinct_labels = (
                weights.select("class_label").distinct().limit(MAX_LABELS + 1).toArrow()
            )
            labels = distinct_labels["class_label"].combine_chunks().sort()
        if len(labels) > MAX_LABELS:
            raise ValueError(f"a model may have at most {MAX_LABELS} labels")
        self._labels = broadcast(labels)

    def with_best_labels(
        self, texts: DataFrame, key: str, k: int, output_col: str = "predictions"
    ) -> DataFrame:
        """Add the top ``k`` ``(class_label, score)`` pairs per row. Rows sharing a key must have the same ``terms``."""
        if self._shipped is not None:
            return texts.withColumn(output_col, self._score_in_place(k))
        with prompt_shuffle_cleanup(texts.sparkSession):
            texts = materialize(texts)
            predictions = materialize(
                self._score_in_blocks(
                    texts.select(key, _input_features()).toDF("key", "terms"), k
                )
            )
        predictions = predictions.toDF("scored_key", output_col)
        return texts.join(
            predictions, F.col(key).eqNullSafe(F.col("scored_key")), "left"
        ).drop("scored_key")

    def _score_in_place(self, k: int) -> Column:
        broadcast_model = self._shipped
        labels = self._labels

        @F.arrow_udf(PREDICTIONS)
        def predict_top_k(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary, matrix = broadcast_model.value
            for term_lists in batches:
                yield from _SparseWeightMatrix(*matrix).best_for_terms(
                    term_lists, vocabulary, labels.value, k
                )

        return predict_top_k(_input_features())

    def _score_in_blocks(self, texts: DataFrame, k: int) -> DataFrame:
        """Return ``(key, best)``. Joins each term's weights once per block to avoid a row per (text, label) pair."""
        labels = self._labels
        num_entries = texts.agg(F.sum(F.size("terms") + k)).first()[0] or 0
        num_blocks = max(1, math.ceil(num_entries / ENTRIES_PER_BLOCK))

        @F.arrow_udf("int")
        def encode_labels(names: pa.Array) -> pa.Array:
            return pc.index_in(names, labels.value)

        def score_block(block: pa.Table, term_weights: pa.Table) -> pa.Table:
            block = block.take(pc.index_in(pc.unique(block["key"]), block["key"]))
            term_weights = term_weights.sort_by("term")
            (label_idx, lengths), (weight, _) = flatten_lists(
                term_weights["label"]
            ), flatten_lists(term_weights["weight"])
            matrix = _SparseWeightMatrix(
                lengths, label_idx.to_numpy(), weight.to_numpy()
            )
            predictions = matrix.best_for_terms(
                block["terms"], term_weights["term"].combine_chunks(), labels.value, k
            )
            return pa.table(
                {"key": block["key"], "best": pa.chunked_array(list(predictions))}
            )

        weights = self._weights.select(
            "term", encode_labels("class_label").alias("label"), "weight"
        )
        by_term = weights.groupBy("term").agg(
            F.collect_list(F.struct("label", "weight")).alias("row")
        )
        block_texts = texts.withColumn(
            "block", F.pmod(F.xxhash64("key"), F.lit(num_blocks))
        )
        block_terms = block_texts.select(
            "block", F.explode("terms").alias("term")
        ).distinct()
        block_weights = block_terms.join(
            by_term.select("term", "row.label", "row.weight"), "term"
        )
        grouped_texts, grouped_weights = (
            group_round_robin(df, "block", num_blocks)
            for df in (block_texts, block_weights)
        )
        return grouped_texts.cogroup(grouped_weights).applyInArrow(
            score_block, f"key {dict(texts.dtypes)['key']}, best {PREDICTIONS}"
        )
