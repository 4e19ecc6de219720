"""Test that exact AUC shuffles scores only as much as aggregating and sorting them requires."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from contentrec.operators.auc import exact_auc
from tests.support import rows, get_shuffle_write_bytes


def test_sorted_scores_are_not_reshuffled(spark):
    columns = (
        "nullif(id % 3, 0) AS name",
        "hash(id) % 90000 / 7 AS score",
        "score > hash(-id) % 9000 AS is_positive",
    )
    scores_df = spark.range(90_000).selectExpr(*columns)
    cumulative_bytes = [get_shuffle_write_bytes(spark)]
    counts_df = scores_df.groupBy("name", "score").agg(
        F.count_if("is_positive"), F.count_if(~F.col("is_positive"))
    )
    counts_df.orderBy("name", "score").toArrow()
    cumulative_bytes.append(get_shuffle_write_bytes(spark))
    actual = dict(rows(exact_auc(scores_df, ["name"]), "name", "auc"))
    baseline_bytes, auc_bytes = np.diff(
        [*cumulative_bytes, get_shuffle_write_bytes(spark)]
    )

    expected = {}
    for name, group in scores_df.toPandas().fillna(0).groupby("name"):
        positive_ranks = group["score"].rank()[group["is_positive"]]
        expected[name or None] = (
            positive_ranks.mean() - (len(positive_ranks) + 1) / 2
        ) / (len(group) - len(positive_ranks))
    assert actual == pytest.approx(expected, abs=1e-12)
    assert auc_bytes < 1.15 * baseline_bytes
