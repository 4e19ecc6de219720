"""Connected components by iterative local contraction (based on Lacki, Mirrokni and Wlodarczyk, 2018).

Each task contracts the components within its own chunks of edges. A node that appears in several chunks
links their local roots, producing a smaller graph for the next iteration. Roots are chosen by hash, so
even a path of sequential ids shrinks by a constant factor per iteration, and the edges of a high-degree
node can be spread over any number of tasks. At least one iteration always runs; once the remaining edges
fit in a single chunk, they are resolved in one task.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.batches import label_connected_components
from contentrec.operators.skew import join_salted, with_salt
from contentrec.session import get_parallelism
from contentrec.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000
MAX_ITERATIONS = 100


def _chunk_edges(
    batches: Iterator[pa.RecordBatch], edges_per_share: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_per_share:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _partition_by_node(edges: DataFrame) -> DataFrame:
    """Co-locate each node's edges to maximise contraction, salting high-degree nodes to avoid skew."""
    symmetric = edges.select(
        F.stack(F.lit(2), "one", "other", "other", "one").alias("one", "other")
    )
    salted = with_salt(
        symmetric,
        symmetric.groupBy("one").count(),
        ["one"],
        size="count",
        salt_by="other",
    )
    return salted.repartition(get_parallelism(edges.sparkSession), "one", "salt")


def _local_roots(edges: DataFrame, seed: int, edges_per_share: int) -> DataFrame:
    """Return ``(share, node, root)`` for every node in each chunk of edges, where ``share`` is the chunk id."""

    def find_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk_index, chunk in enumerate(_chunk_edges(batches, edges_per_share)):
            endpoints = pa.concat_arrays(
                chunk["one"].chunks + chunk["other"].chunks
            ).dictionary_encode()
            node_indices = endpoints.indices.to_numpy()
            priority = np.empty(len(endpoints.dictionary), np.int64)
            priority[node_indices] = np.concatenate(
                [chunk["one_priority"], chunk["other_priority"]]
            )
            order = np.argsort(priority)
            nodes = endpoints.dictionary.take(order)
            root_indices = label_connected_components(
                len(nodes), *np.argsort(order)[node_indices].reshape(2, -1)
            )
            chunk_id = np.full(
                len(nodes), TaskContext.get().partitionId() << 32 | chunk_index
            )
            yield pa.record_batch(
                {"share": chunk_id, "node": nodes, "root": nodes.take(root_indices)}
            )

    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("one", "other")
    }
    node_type = edges.schema["one"].dataType.simpleString()
    return edges.withColumns(priorities).mapInArrow(
        find_roots, f"share bigint, node {node_type}, root {node_type}"
    )


def _edges_between_roots(forest: DataFrame) -> DataFrame:
    roots = forest.groupBy("node").agg(F.collect_set("root").alias("roots"))
    edges = roots.select(
        F.array_min("roots").alias("one"), F.explode("roots").alias("other")
    )
    return edges.filter(F.col("one") != F.col("other")).distinct()


def _relabel(forest: DataFrame, final_roots: DataFrame) -> DataFrame:
    """Return ``(node, root)`` with local roots replaced by final roots. Joining per chunk avoids skew."""
    local_roots = forest.filter(F.col("node") == F.col("root"))
    root_mapping = local_roots.join(
        final_roots.toDF("node", "final"), "node", "left"
    ).drop("node")
    relabelled = forest.join(root_mapping, ["share", "root"])
    return relabelled.select(
        "node", F.coalesce("final", "root").alias("root")
    ).distinct()


def clusters(
    links: DataFrame, src_col: str, dst_col: str, edges_per_share: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, cluster_id, cluster_size)`` for every node that is connected to another node.

    Edges are undirected. The cluster id is the smallest node in the connected component.
    """
    edges = materialize(
        links.select(src_col, dst_col)
        .toDF("one", "other")
        .filter(F.col("one") != F.col("other"))
    )
    forests = []
    for seed in range(MAX_ITERATIONS):
        forests.append(
            materialize(_local_roots(_partition_by_node(edges), seed, edges_per_share))
        )
        edges = materialize(_edges_between_roots(forests[-1]))
        if edges.count() < edges_per_share:
            break
    else:
        raise RuntimeError(
            f"the clusters were not settled after {MAX_ITERATIONS} passes"
        )

    roots = materialize(
        _local_roots(edges.coalesce(1), seed, edges_per_share).drop("share")
    )
    for forest in reversed(forests):
        roots = materialize(_relabel(forest, roots))
    components = roots.groupBy("root").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_salted(
        roots, components, ["root"], size="cluster_size", salt_by="node"
    ).drop("root")
