"""Click prediction model: gradient-boosted decision trees trained with logistic loss on encoded samples."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.batches import matrix_to_list_array
from contentrec.functions.lists import expand_struct
from contentrec.models.boosting import train_boosted_trees
from contentrec.models.descent import logistic
from contentrec.models.trees import (
    NODE_DTYPE,
    BoostingParams,
    SparseRows,
    as_records,
    as_table,
)
from contentrec.operators.features import is_positive
from contentrec.sources import files

_SPLIT_FIELDS = ("feature_id", "threshold", "missing_left", "gain")


def _format_tree(number: int, tree: np.ndarray) -> Iterator[str]:
    yield f"Tree {number}"
    nodes = sorted(tree.tolist(), key=lambda node: f"{node[0]:b}")
    for node_id, feature_id, threshold, missing_left, gain, cover, leaf_value in nodes:
        split_text = f"feature {feature_id} < {threshold!r}{' or missing' * missing_left}, gain {gain:.6g}"
        node_text = split_text if np.isnan(leaf_value) else f"leaf {leaf_value:.6g}"
        yield f"{'  ' * node_id.bit_length()}{node_id}: {node_text}, cover {cover:.6g}"


@dataclass(frozen=True)
class ClickModel:
    """A boosted tree ensemble for click prediction. Features not used in any split are ignored."""

    trees: list[np.ndarray]

    @classmethod
    def fit(
        cls, encoded: DataFrame, params: BoostingParams = BoostingParams()
    ) -> "ClickModel":
        """Train on materialised samples with a ``label`` and any number of distinct encoded ``features``."""
        return cls(
            train_boosted_trees(
                encoded.withColumn("label", is_positive().cast("int")), params
            )
        )

    def _margins(self) -> Column:
        """Return each sample's cumulative log odds after each tree."""
        trees = self.trees

        @F.arrow_udf("array<double>")
        def predict_staged_margins(features: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                np.cumsum(list(SparseRows(features).leaf_values(trees)), axis=0).T
            )

        return predict_staged_margins("features")

    def score(self, encoded: DataFrame, output_col: str = "click_score") -> DataFrame:
        """Add the predicted click probability, which is not corrected for downsampling."""
        trees = self.trees

        @F.arrow_udf("double")
        def predict_probability(features: pa.Array) -> pa.Array:
            return pa.array(logistic(sum(SparseRows(features).leaf_values(trees))))

        # Spark cannot pass the encoder's lambda expressions to a Python UDF, so evaluate the features column first.
        projected = encoded.select(
            *encoded.drop("features").columns, expand_struct(F.struct("features"))
        )
        return projected.withColumn(output_col, predict_probability("features"))

    def staged_scores(self, encoded: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Return a ranking ``score`` per sample and ``boost_round``: the margin after that many trees."""
        staged = encoded.select(
            *passthrough_cols,
            F.posexplode_outer(self._margins()).alias("boost_round", "score"),
        )
        return staged.withColumn("boost_round", F.col("boost_round") + 1)

    def dump(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``boost_round`` and ``node_id``. Fields that do not apply to the node type are null."""
        rounds = np.repeat(
            np.arange(1, len(self.trees) + 1, dtype=np.int32),
            list(map(len, self.trees)),
        )
        nodes = spark.createDataFrame(
            as_table(np.concatenate(self.trees)).add_column(0, "boost_round", [rounds])
        )
        is_split = F.isnan("leaf_value")
        split_cols = {name: F.when(is_split, F.col(name)) for name in _SPLIT_FIELDS}
        return nodes.withColumns(
            split_cols | {"leaf_value": F.when(~is_split, F.col("leaf_value"))}
        )

    @classmethod
    def from_dump(cls, dump: DataFrame) -> "ClickModel":
        """Rebuild a model from the output of :meth:`dump`."""
        nodes = dump.fillna({"feature_id": 0, "missing_left": False}).toArrow()
        nodes = as_records(
            nodes.sort_by([("boost_round", "ascending"), ("node_id", "ascending")]),
            NODE_DTYPE,
        )
        return cls(np.split(nodes, np.flatnonzero(nodes["node_id"] == 1)[1:]))

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return ``(feature_id, importance)``, where importance is each split feature's fraction of the total gain."""
        total_gain = sum(np.nansum(tree["gain"]) for tree in self.trees)
        by_feature = self.dump(spark).dropna(subset="gain").groupBy("feature_id")
        return by_feature.agg(
            F.try_divide(F.sum("gain"), F.lit(float(total_gain))).alias("importance")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the trees as Parquet and as human-readable text."""
        self.dump(spark).coalesce(1).write.parquet(f"{model_dir}/trees")
        lines = (
            line
            for number, tree in enumerate(self.trees, 1)
            for line in _format_tree(number, tree)
        )
        files.write_text_atomic(
            spark, f"{model_dir}/trees.txt", "".join(f"{line}\n" for line in lines)
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ClickModel":
        """Load a model written by :meth:`save`."""
        return cls.from_dump(spark.read.parquet(f"{model_dir}/trees"))
