"""Exact area under the ROC curve, computed without binning or moving a whole group to one task."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _merge_partial_counts(
    partial_counts: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial counts per key. Positives in each score range outrank all negatives in lower ranges."""
    negatives_below = F.sum("negatives").over(
        Window.partitionBy(*keys).orderBy(order_col)
    ) - F.col("negatives")
    return (
        partial_counts.withColumn(
            "wins", F.col("wins") + F.col("positives").cast("double") * negatives_below
        )
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in ("positives", "negatives", "wins")))
    )


def _compute_partial_counts(score_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate counts to one row per key and Arrow batch, without a shuffle.

    The input must be sorted by key and score. The ``piece`` column holds the batch index.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(batches):
            positives, negatives = (
                batch["positives"].to_numpy(),
                batch["negatives"].to_numpy(),
            )
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [np.arange(len(batch))]
            )
            starts = np.sort(
                indexed.group_by(keys, use_threads=False).aggregate([("row", "min")])[
                    "row_min"
                ]
            )
            group_keys, negatives_below = (
                batch.select(keys).take(starts),
                np.cumsum(negatives) - negatives,
            )
            negatives_below -= np.repeat(
                negatives_below[starts], np.diff(starts, append=len(batch))
            )
            sums = (
                np.add.reduceat(counts, starts)
                for counts in (
                    positives,
                    negatives,
                    positives * (negatives_below + negatives / 2),
                )
            )
            yield pa.record_batch(
                [*group_keys.columns, np.full(len(starts), batch_index), *sums],
                schema.names,
            )

    batch_index_col = F.lit(0).cast("bigint").alias("piece")
    wins_col = F.lit(0.0).alias("wins")
    schema = score_counts.select(
        *keys, batch_index_col, "positives", "negatives", wins_col
    ).schema.toNullable()
    return score_counts.select(*keys, "positives", "negatives").mapInArrow(
        aggregate_batches, schema
    )


def exact_auc(predictions: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute ``positives``, ``negatives`` and ``auc`` per group from ``score`` and ``is_positive``.

    The AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties counting
    as half. It is null if either class is absent. Counts are aggregated per batch of sorted scores, then per
    range partition, then per group, so only one row per batch and group is shuffled after the sort.
    """
    positives = F.col("positives").cast("double")
    negatives = F.col("negatives")
    score_counts = (
        predictions.groupBy(*group_cols, "score")
        .agg(
            F.count_if("is_positive").alias("positives"),
            F.count_if(~F.col("is_positive")).alias("negatives"),
        )
        .repartitionByRange(*group_cols, "score")
        .sortWithinPartitions(*group_cols, "score")
        .withColumn("score_range", F.spark_partition_id())
    )
    range_keys = [*group_cols, "score_range"]
    group_counts = _merge_partial_counts(
        _merge_partial_counts(
            _compute_partial_counts(score_counts, range_keys), range_keys, "piece"
        ),
        group_cols,
        "score_range",
    )
    return group_counts.withColumn(
        "auc", F.try_divide("wins", positives * negatives)
    ).drop("wins")
