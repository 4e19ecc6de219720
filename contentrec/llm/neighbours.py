"""Approximate nearest neighbour search by inner product, using one robust-pruned graph per shard.

Rows are hash-partitioned into shards by id, so dense clusters and duplicates do not skew shard sizes. The
index is a regular table. Queries are replicated to every shard in blocks, beam search generates candidates,
and the candidates are rescored exactly using the original vectors.

Maximum inner product search (MIPS) is reduced to a distance search by adding a dimension that places all
vectors on a sphere (Bachrach et al., 2014).
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from contentrec.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    slice_by_cost,
)
from contentrec.llm.graph import (
    GraphSettings,
    beam_search,
    build_edges,
    build_adjacency_lists,
    build_search_graph,
)
from contentrec.llm.rows import assign_row_ids
from contentrec.llm.vectors import as_matrix, is_valid_vector, l2_normalise
from contentrec.operators.skew import top_k_per_key
from contentrec.session import get_parallelism
from contentrec.sources.scratch import materialize

SHARD_ROWS = 8192
QUERIES_PER_BLOCK = 16384

_AUDIT_SAMPLE_SIZE = 64
_VALUES_PER_BATCH = 2**22


class VectorIndex(NamedTuple):
    """Sharded graph index.

    ``nodes`` has columns ``(shard, row_id, vec_id, vector, node, edges)``. Duplicate vectors in a shard share a node.
    """

    nodes: DataFrame
    shards: int
    width: int


def _augment_for_mips(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    )


def _select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(row_id, vec_id, vector)`` for rows with a valid vector."""
    rows = vectors.select(F.col("vec_id").cast("bigint"), "embedding").toDF(
        "vec_id", "vector"
    )
    return assign_row_ids(
        rows.filter(is_valid_vector(F.col("vector"))), "vec_id"
    ).select("row_id", "row.*")


def build_index(
    vectors: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> VectorIndex:
    """Index all valid ``(vec_id, embedding)`` rows, including those with null or duplicate ids.

    Vectors that are null, empty or zero, or contain a null or non-finite component, are skipped. Shorter
    vectors are zero-padded to the largest dimension.
    """
    rows = _select_valid_vectors(vectors)
    num_rows, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_shards = max(1, math.ceil(num_rows / shard_rows))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("row_id"), F.lit(num_shards)))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        unique_vectors, node_ids = np.unique(
            as_matrix(shard["vector"], width), axis=0, return_inverse=True
        )
        edges = build_edges(_augment_for_mips(unique_vectors), settings)[node_ids]
        edge_lists = to_list_array(edges[edges >= 0], (edges >= 0).sum(axis=1))
        return shard.append_column("node", [node_ids]).append_column(
            "edges", edge_lists
        )

    schema = (
        rows.schema.toNullable()
        .add("node", "long")
        .add("edges", ArrayType(IntegerType()))
    )
    by_shard = rows.repartition(
        max(num_shards, get_parallelism(vectors.sparkSession)), "shard"
    ).groupBy("shard")
    return VectorIndex(
        materialize(by_shard.applyInArrow(build_shard_graph, schema)),
        num_shards,
        width or 1,
    )


def _augment_queries(queries: np.ndarray) -> np.ndarray:
    return np.pad(l2_normalise(queries), ((0, 0), (0, 1)))


class _Shard:
    """An index shard loaded into a task's memory. Input rows must be sorted by node, then by id."""

    def __init__(self, rows: pa.Table, width: int):
        self.copies = np.bincount(rows["node"])
        self.first_rows = lengths_to_offsets(self.copies)[:-1]
        nodes = rows.take(self.first_rows)
        self.vectors = as_matrix(nodes["vector"], width)
        self.ids = nodes["row_id"].to_numpy()
        targets, degrees = flatten_lists(nodes["edges"])
        self.graph = build_search_graph(
            _augment_for_mips(self.vectors),
            build_adjacency_lists(
                len(nodes), get_parent_indices(degrees), targets.to_numpy()
            ),
        )

    def audited_beam(
        self, queries: np.ndarray, k: int, beam: int, recall: float
    ) -> int:
        """Return the beam width, doubled until a query sample reaches the target recall against brute force."""
        sample = queries[:: math.ceil(len(queries) / _AUDIT_SAMPLE_SIZE)]
        k = min(k, len(self.vectors))
        scores = sample @ self.vectors.T
        is_top_k = np.pad(
            scores >= np.partition(scores, -k, axis=1)[:, -k, None], ((0, 0), (0, 1))
        )
        while beam < len(self.vectors):
            hits = np.take_along_axis(
                is_top_k,
                beam_search(self.graph, _augment_queries(sample), beam),
                axis=1,
            )
            if np.minimum(hits.sum(axis=1), k).mean() >= recall * k:
                break
            beam *= 2
        return min(beam, len(self.vectors))

    def nearest(
        self, queries: np.ndarray, k: int, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (query index, row index, exact score), with up to ``k`` rows per top-``k`` node."""
        for batch in slice_by_cost(
            np.full(len(queries), beam * queries.shape[1]), _VALUES_PER_BATCH
        ):
            nodes = beam_search(self.graph, _augment_queries(queries[batch]), beam)
            scores = np.where(
                nodes >= 0,
                (self.vectors[nodes] * queries[batch, None, :]).sum(axis=2),
                -np.inf,
            )
            top_k = np.lexsort((self.ids[nodes], -scores))[:, :k]
            nodes, scores = (
                np.take_along_axis(values, top_k, axis=1).ravel()
                for values in (nodes, scores)
            )
            row_counts = np.minimum(self.copies[nodes], k) * (nodes >= 0)
            hit_idx = get_parent_indices(row_counts)
            yield batch.start + hit_idx // top_k.shape[1], concat_ranges(
                self.first_rows[nodes], row_counts
            ), scores[hit_idx]


def _each(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("bigint")))


def _search_index(
    index: VectorIndex,
    rows: DataFrame,
    k: int,
    beam: int,
    recall: float,
    *,
    indexed: bool
) -> DataFrame:
    queries = rows.select("row_id", "vec_id", "vector").toDF(
        "query_row", "query_id", "query"
    )
    num_queries, query_width = queries.agg(F.count("*"), F.max(F.size("query"))).first()
    num_blocks = max(1, math.ceil(num_queries / QUERIES_PER_BLOCK))
    width = max(index.width, query_width or 0)
    fetch_k = k + 1 if indexed else k

    def search_block(nodes: pa.Table, block: pa.Table) -> pa.Table:
        nodes, block = nodes.sort_by(
            [("node", "ascending"), ("row_id", "ascending")]
        ), block.sort_by("query_row")
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(nodes) and len(block):
            shard = _Shard(nodes, width)
            query_matrix = as_matrix(block["query"], width)
            results += shard.nearest(
                query_matrix,
                fetch_k,
                shard.audited_beam(query_matrix, fetch_k, max(beam, fetch_k), recall),
            )
        query_idx, row_idx, scores = map(np.concatenate, zip(*results))
        query_columns = {
            name: block[name].take(query_idx) for name in ("query_row", "query_id")
        }
        return pa.table(
            query_columns
            | {name: nodes[name].take(row_idx) for name in ("row_id", "vec_id")}
            | {"score": scores}
        )

    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64("query_row"), F.lit(num_blocks))
    )
    grouped_nodes, grouped_queries = (
        df.repartition(get_parallelism(df.sparkSession), "shard", "block").groupBy(
            "shard", "block"
        )
        for df in (
            index.nodes.withColumn("block", _each(num_blocks)),
            queries.withColumn("shard", _each(index.shards)),
        )
    )
    hits = grouped_nodes.cogroup(grouped_queries).applyInArrow(
        search_block,
        "query_row bigint, query_id bigint, row_id bigint, vec_id bigint, score double",
    )
    if indexed:
        hits = hits.filter(F.col("row_id") != F.col("query_row"))
    ranked = top_k_per_key(hits, ["query_row"], [F.desc("score"), "row_id"], k)
    return ranked.select(
        "query_id", F.col("list_rank").cast("int").alias("rank"), "vec_id", "score"
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    beam: int = 128,
    recall: float = 0.95,
) -> DataFrame:
    """Find the approximate top ``k`` neighbours by inner product for each ``(vec_id, embedding)`` query.

    Returns ``(query_id, rank, vec_id, score)``. Ranks start at 1 and ties are broken by ascending id, nulls last.
    A valid query returns fewer than ``k`` rows only if the index has fewer. Each task checks a sample of its queries
    against brute force and widens the beam until the sample reaches ``recall``.

    Invalid query vectors return no rows, and duplicate queries each get their own results. Other columns are
    ignored regardless of name. The result is empty if the index or the query table is empty.
    """
    return _search_index(
        index, _select_valid_vectors(queries), k, beam, recall, indexed=False
    )


def find_indexed_neighbours(
    index: VectorIndex, is_query: Column, k: int, beam: int = 128, recall: float = 0.95
) -> DataFrame:
    """Like :func:`search`, for indexed rows whose ``vec_id`` satisfies ``is_query``. Excludes self-matches."""
    return _search_index(
        index, index.nodes.filter(is_query), k, beam, recall, indexed=True
    )
