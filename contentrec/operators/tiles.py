"""Compare vectors that share a cell, in tiles of bounded size.

A similarity search first assigns vectors to cells, so that only vectors in the same cell need to be compared.
Large cells are split into blocks, and each (query block, target block) pair forms a tile processed by one task.
Candidate pairs exist only inside that task: Spark shuffles just the input vectors and the output matches.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentrec.batches import top_k_per_group
from contentrec.functions.lists import empty_if_null
from contentrec.operators.skew import top_k_per_key
from contentrec.session import get_parallelism
from contentrec.sources.scratch import materialize

# Cosines are compared at this many decimals, so tasks also keep pairs within the margin below a threshold.
COSINE_DECIMALS = 6
ROUNDING_MARGIN = 2 * 10.0**-COSINE_DECIMALS

# Caps the broadcast list of cells that are split into blocks. Any cell beyond the cap holds less than
# 1 / MAX_SPLIT_CELLS of all vectors.
MAX_SPLIT_CELLS = 1_000_000


def rounded_cosine() -> Column:
    """Round ``cosine`` so that comparisons do not depend on floating-point summation order."""
    return F.round("cosine", COSINE_DECIMALS)


class Matches(NamedTuple):
    """Matched pairs within a tile: query row indices, target row indices and cosine similarities."""

    query: np.ndarray
    target: np.ndarray
    cosine: np.ndarray

    @classmethod
    def from_matrix(
        cls,
        rows: np.ndarray,
        cosines: np.ndarray,
        thresholds: np.ndarray,
        k: int | None,
    ) -> "Matches":
        """Select each query's top ``k`` matches above its threshold from a query-by-target cosine matrix."""
        is_candidate = cosines > thresholds[:, None]
        if k is not None and np.count_nonzero(is_candidate) > 2 * k * len(rows):
            is_candidate &= (
                cosines
                > np.partition(cosines, -k, axis=1)[:, -k, None] - ROUNDING_MARGIN
            )
        row_idx, target_idx = np.divmod(np.flatnonzero(is_candidate), cosines.shape[1])
        return cls(rows[row_idx], target_idx, cosines[row_idx, target_idx]).best(k)

    def select(self, indexer: np.ndarray) -> "Matches":
        """Return the pairs selected by a boolean mask or an index array."""
        return self._make(column[indexer] for column in self)

    def best(self, k: int | None) -> "Matches":
        """Return the top ``k`` pairs per query, or all pairs if ``k`` is None."""
        return (
            self
            if k is None
            else self.select(top_k_per_group(self.query, self.cosine, self.target, k))
        )


Matcher = Callable[[pa.Table, pa.Table], Iterator[Matches]]


def with_role_flags(vectors: DataFrame, *, query: bool, target: bool) -> DataFrame:
    """Add the ``is_query`` and ``is_target`` flags, marking vectors as search queries, targets or both."""
    return vectors.withColumns({"is_query": F.lit(query), "is_target": F.lit(target)})


def _replicate_to_tiles(
    vectors: DataFrame, block_size: int, symmetric: bool
) -> DataFrame:
    """Replicate each vector to every ``tile`` it belongs to in its cell, setting its role flags per tile."""
    is_query, is_target, height, width, tile = map(
        F.col, ("is_query", "is_target", "height", "width", "tile")
    )
    grid = vectors.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_query, F.col("size"))) / block_size).alias("height"),
        F.ceil(F.sum(F.when(is_target, F.col("size"))) / block_size).alias("width"),
    )
    large_cells = grid.fillna(1).filter(height * width > 1)
    split_cells = large_cells.orderBy(F.desc(height + width), "cell").limit(
        MAX_SPLIT_CELLS
    )

    # A cell's tiles are numbered in row-major order. Replicate queries across their row, targets down their column.
    query_row = F.pmod(F.xxhash64("id"), height)
    target_column = F.pmod(F.xxhash64("id"), width)
    query_tiles = F.when(
        is_query, F.sequence(query_row * width, (query_row + 1) * width - 1)
    )
    target_tiles = F.when(
        is_target, F.sequence(target_column, height * width - 1, width)
    )
    row, column = F.floor(tile / width), tile % width
    replicated = (
        vectors.join(F.broadcast(split_cells), "cell", "left")
        .fillna(1, ["height", "width"])
        .withColumn(
            "tile",
            F.explode(
                F.array_union(empty_if_null(query_tiles), empty_if_null(target_tiles))
            ),
        )
        .withColumns(
            {
                "is_query": is_query & (row == query_row),
                "is_target": is_target & (column == target_column),
            }
        )
    )
    return (replicated.filter(row <= column) if symmetric else replicated).drop(
        "height", "width"
    )


def match_in_tiles(
    vectors: DataFrame,
    matcher: Matcher,
    block_size: int,
    *,
    symmetric: bool = False,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Run ``matcher`` on each tile and return ``(id, other_id, cosine)`` with the query's ``carry`` columns.

    ``vectors`` must have the columns ``cell``, ``id``, ``size``, ``is_query`` and ``is_target``, and is scanned
    twice. The vector sizes in a block sum to about ``block_size``. The matcher receives a tile's queries and
    targets sorted by id. With ``symmetric``, which requires every vector to be both a query and a target, each
    pair of blocks is compared only once.
    """
    query_cols = ["id", *carry]
    schema = vectors.select(
        "id", F.col("id").alias("other_id"), F.lit(0.0).alias("cosine"), *carry
    ).schema.toNullable()

    def match_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).sort_by("id")
        queries = rows.filter(rows["is_query"])
        targets = rows.filter(rows["is_target"])
        if len(queries) and len(targets):
            target_ids, query_ids, *carry_arrays = (
                column.combine_chunks()
                for column in (targets["id"], *queries.select(query_cols))
            )
            for query_idx, target_idx, cosine in matcher(queries, targets):
                if len(cosine):
                    pair_arrays = [
                        query_ids.take(query_idx),
                        target_ids.take(target_idx),
                        cosine.clip(-1, 1),
                    ]
                    yield pa.record_batch(
                        pair_arrays
                        + [column.take(query_idx) for column in carry_arrays],
                        schema.names,
                    )

    # Tiles are compute-heavy for their size, so assign them to tasks round-robin instead of coalescing them.
    num_tasks = get_parallelism(vectors.sparkSession)
    task_id = F.pmod(F.col("cell") + F.col("tile"), num_tasks).cast("int")
    tiles = (
        _replicate_to_tiles(vectors, block_size, symmetric)
        .withColumn("task", task_id)
        .repartitionById(num_tasks, "task")
    )
    return tiles.groupBy("task", "cell", "tile").applyInArrow(match_tile, schema)


def fingerprint(*vector_cols: str) -> Column:
    """Return a 128-bit hash of the vector columns as ``content``, used to identify duplicate vectors."""
    return F.concat_ws(
        ":", F.xxhash64(*vector_cols), F.xxhash64(F.lit(1), *vector_cols)
    ).alias("content")


def limit_duplicate_targets(vectors: DataFrame, k: int) -> DataFrame:
    """Set ``is_target`` for only the ``k + 1`` smallest ids per ``content``. ``vectors`` should be materialized.

    Ties are broken by the smaller id, so no other duplicate can be among any vector's ``k`` nearest neighbours.
    Excluding them makes the work for millions of duplicates linear instead of quadratic, with the same results.
    """
    first_copies = top_k_per_key(
        vectors.select("id", "content"), ["content"], ["id"], k + 1
    )
    target_ids = materialize(first_copies.select("id", F.lit(True).alias("is_target")))
    return (
        vectors.drop("is_target", "content")
        .join(target_ids, "id", "left")
        .fillna({"is_target": False})
    )


def nearest(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct matches per id with their ``list_rank``, excluding self-matches."""
    window = Window.partitionBy("id").orderBy(rounded_cosine().desc(), "other_id")
    ranked = matches.filter(F.col("id") != F.col("other_id")).withColumn(
        "list_rank", F.dense_rank().over(window)
    )
    return (
        ranked.filter(F.col("list_rank") <= k)
        .groupBy("id", "other_id")
        .agg(
            F.max("cosine").alias("cosine"),
            F.min("list_rank").cast("bigint").alias("list_rank"),
        )
    )
