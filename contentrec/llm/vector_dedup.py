"""Near-duplicate embedding detection using robust-pruned graphs on overlapping cluster shards.

Each distinct vector is assigned to its few nearest clusters. A graph is built per cluster, and a vector's adjacency
lists are merged across its clusters. Each vector is then queried in its clusters, starting from their medoids and
its own neighbours, with a beam width that doubles while at least half of the beam is in range. Matches are verified
in double precision. A recall audit compares a bounded sample with brute force and increases the overlap if needed.
It scores vectors with few links separately from those in dense groups, whose links are far easier to find. Since a
sample may contain no links, synthetic probes just within the threshold of a vector are queried as well.

A cluster centroid concatenates one centroid from each half of the dimensions, so a bounded sample yields millions of
clusters (Babenko and Lempitsky, 2012). An oversized cluster is split into shards that are searched pairwise.
Tasks return link counts and a spanning forest instead of individual links. In a dense group of near-duplicates, the
core (vectors within half the threshold angle of the centre) is a clique, so its links are counted without a search.
"""

import math
from collections.abc import Iterator
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.batches import (
    to_list_array,
    flatten_lists,
    label_connected_components,
    get_parent_indices,
    matrix_to_list_array,
    slice_by_cost,
)
from contentrec.llm.graph import (
    Graph,
    GraphSettings,
    beam_search,
    build_edges,
    build_adjacency_lists,
    build_search_graph,
)
from contentrec.llm.rows import assign_row_ids, with_components
from contentrec.llm.tallies import sum_over_tasks
from contentrec.llm.vectors import (
    as_matrix,
    score_centres,
    is_valid_vector,
    kmeans,
    l2_normalise,
)
from contentrec.operators.skew import join_lookup
from contentrec.operators.tiles import fingerprint
from contentrec.session import get_parallelism
from contentrec.sources.scratch import Workspace, materialize

_FIRST_BEAM = 32
_WIDEST_BEAM = 128
_MIN_CROWD = 8
_FEW_LINKS, _MANY_LINKS, _IN_CORE = range(3)
_VALUES_PER_BATCH = 2**21
# Angle between a probe and its source vector, as a fraction of the threshold angle.
_PROBE_ANGLE = 0.99
# Every nth sampled vector is used as a seed when detecting dense groups.
_SEED_SPACING = 4


class DedupSettings(NamedTuple):
    """Sharding parameters and recall targets for the near-duplicate search.

    Centroids are fitted on ``sample_rows`` vectors. Each vector is assigned to ``overlap`` clusters, sized for shards
    of ``shard_rows``. The audit samples ``audit_rows`` vectors at a time, up to ``max_audit_rows``, until
    ``sparse_rows`` of them are outside dense cores and have few links. The overlap doubles until each stratum (few
    links, many links, in a core) reaches ``recall`` and at least ``min_recall`` of the ``probe_rows`` probes retrieve
    their source vector. Once the overlap reaches ``max_overlap``, ``min_recall`` is accepted for all of them, and
    anything lower raises an error.
    """

    graph: GraphSettings = GraphSettings(degree=24, beam=32)
    shard_rows: int = 8192
    overlap: int = 4
    sample_rows: int = 32768
    audit_rows: int = 2048
    recall: float = 0.97
    max_overlap: int = 64
    min_recall: float = 0.9
    sparse_rows: int = 512
    max_audit_rows: int = 8192
    probe_rows: int = 512


def _train_codebooks(sample: np.ndarray, clusters: int) -> list[np.ndarray]:
    return [
        kmeans(half, math.isqrt(clusters - 1) + 1)
        for half in np.array_split(sample, 2, axis=1)
    ]


def _nearest_clusters(
    points: np.ndarray, codebooks: list[np.ndarray], overlap: int
) -> np.ndarray:
    scores = [
        score_centres(half, codebook)
        for half, codebook in zip(np.array_split(points, 2, axis=1), codebooks)
    ]
    first, second = (np.argsort(-score, axis=1)[:, :overlap] for score in scores)
    row_idx = np.arange(len(points))[:, None]
    pair_scores = (
        scores[0][row_idx, first][:, :, None] + scores[1][row_idx, second][:, None, :]
    ).reshape(len(points), -1)
    cluster_ids = (first[:, :, None] * len(codebooks[1]) + second[:, None, :]).reshape(
        len(points), -1
    )
    return cluster_ids[row_idx, np.argsort(-pair_scores, axis=1)[:, :overlap]]


def _core_cosine_threshold(threshold: float) -> float:
    """Return the cosine similarity to a shared centre that guarantees two vectors are linked."""
    return math.cos(math.acos(threshold) / 2) + 1e-9


def _find_dense_centres(points: np.ndarray, threshold: float) -> np.ndarray:
    """Find the centres of dense groups in a sample, far enough apart that no link connects two cores."""
    points_f32 = points.astype(np.float32)
    centres = np.empty((0, points.shape[1]))
    core_cosine = _core_cosine_threshold(threshold)
    separation_cosine = math.cos(min(2 * math.acos(threshold), math.pi))
    seeds = points_f32[::_SEED_SPACING]
    batches = slice_by_cost(np.full(len(seeds), len(points)), _VALUES_PER_BATCH)
    sizes = np.concatenate(
        [
            np.count_nonzero(seeds[batch] @ points_f32.T >= core_cosine, axis=1)
            for batch in batches
        ]
    )
    for seed in seeds[
        np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes >= _MIN_CROWD)]
    ]:
        if (centres @ seed < core_cosine).all():
            centre = l2_normalise(
                points[points_f32 @ seed >= core_cosine].sum(axis=0, keepdims=True)
            )
            if (centres @ centre.T < separation_cosine).all():
                centres = np.vstack([centres, centre])
    return centres


def _generate_probes(
    sample: pa.Table, dense_centres: np.ndarray, threshold: float, count: int
) -> pa.Table:
    """Generate a probe ``vector`` just within the threshold of each of up to ``count`` sampled non-core nodes."""
    points = l2_normalise(as_matrix(sample["vector"], dense_centres.shape[1]))
    non_core_rows = (
        row
        for row, point in enumerate(points)
        if (dense_centres @ point < _core_cosine_threshold(threshold)).all()
    )
    source_rows = np.fromiter(islice(non_core_rows, count), np.int64)
    sources = points[source_rows]
    angle = _PROBE_ANGLE * math.acos(threshold)
    orthogonal = np.random.default_rng(0).normal(size=sources.shape)
    orthogonal -= sources * (orthogonal * sources).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-12)
    vectors = matrix_to_list_array(
        (math.cos(angle) * sources + math.sin(angle) * orthogonal).astype(np.float32)
    )
    return pa.table({"node": sample["node"].take(source_rows), "vector": vectors})


def _placed(
    nodes: DataFrame,
    codebooks: list[np.ndarray],
    dense_centres: np.ndarray,
    threshold: float,
    overlap: int,
) -> DataFrame:
    """Add each node's nearest ``clusters`` and, as ``crowd``, the dense group whose core contains it, if any."""
    broadcast = nodes.sparkSession.sparkContext.broadcast((codebooks, dense_centres))
    width = dense_centres.shape[1]
    values_per_row = len(codebooks[0]) + min(overlap, len(codebooks[0])) ** 2

    @F.arrow_udf("clusters array<bigint>, crowd bigint")
    def assign_vectors(vectors: pa.Array) -> pa.Array:
        (task_codebooks, centres), points = broadcast.value, l2_normalise(
            as_matrix(vectors, width)
        )
        batches = slice_by_cost(np.full(len(points), values_per_row), _VALUES_PER_BATCH)
        clusters = matrix_to_list_array(
            np.vstack(
                [
                    _nearest_clusters(points[batch], task_codebooks, overlap)
                    for batch in batches
                ]
            )
        )
        in_core = points @ centres.T >= _core_cosine_threshold(threshold)
        core_ids = pa.array(
            in_core @ np.arange(len(centres)), mask=~in_core.any(axis=1)
        )
        return pa.record_batch(
            {"clusters": clusters, "crowd": core_ids}
        ).to_struct_array()

    return nodes.withColumn("place", assign_vectors("vector")).select(
        *nodes.columns, "place.*"
    )


def _compute_core_links(assignments: DataFrame, workspace: Workspace) -> DataFrame:
    """Return ``(node, n_links, root)`` for the links within each dense core."""
    cores = workspace.lookup(
        assignments.groupBy("crowd").agg(
            F.sum("copies").alias("rows"), F.min("node").alias("root")
        )
    )
    return assignments.join(cores, "crowd").select(
        "node", (F.col("rows") - F.col("copies")).alias("n_links"), "root"
    )


def _assign_clusters(
    assignments: DataFrame, probes: DataFrame, shard_rows: int, workspace: Workspace
) -> list[DataFrame]:
    """Explode nodes and probes to one row per ``cluster`` and assign each row a shard (``piece``).

    The first ``graphs`` shards hold the non-core nodes. Each probe goes to the shard that would hold its source node.
    """
    members, probe_members = (
        df.withColumn("cluster", F.explode("clusters")) for df in (assignments, probes)
    )
    in_core = F.isnotnull("crowd")
    graph_shards, core_shards = (
        F.ceil(F.count_if(condition) / shard_rows) for condition in (~in_core, in_core)
    )
    shard_counts = members.groupBy("cluster").agg(
        graph_shards.alias("graphs"), (graph_shards + core_shards).alias("pieces")
    )
    shard_counts = workspace.lookup(shard_counts.where(F.col("graphs") > 0))
    core_shard_id = F.col("graphs") + F.pmod(
        F.xxhash64("node"), F.col("pieces") - F.col("graphs")
    )
    shard_id = F.when(in_core, core_shard_id).otherwise(
        F.pmod(F.xxhash64("node"), "graphs")
    )
    return [
        df.join(shard_counts, "cluster").withColumn("piece", shard_id)
        for df in (members, probe_members)
    ]


def _merge_neighbour_lists(
    members: DataFrame, width: int, settings: GraphSettings
) -> DataFrame:
    """Build a graph per shard and return ``(node, neighbours)``, merged across each node's clusters."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        edges = build_edges(l2_normalise(as_matrix(shard["vector"], width)), settings)
        neighbours = to_list_array(
            shard["node"].to_numpy()[edges[edges >= 0]], (edges >= 0).sum(axis=1)
        )
        return pa.table({"node": shard["node"], "neighbours": neighbours})

    shards = members.select("cluster", "piece", "node", "vector")
    shards = shards.repartition(
        get_parallelism(members.sparkSession), "cluster", "piece"
    ).groupBy("cluster", "piece")
    neighbour_lists = shards.applyInArrow(
        build_shard_graph, "node bigint, neighbours array<bigint>"
    ).groupBy("node")
    return neighbour_lists.agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )


def _range_search(
    graph: Graph,
    points: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Return a query-by-point link mask. Queries that saturate the widest beam fall back to brute force."""
    linked = np.zeros((len(queries), len(points)), bool)
    pending = np.arange(len(queries))
    beam_width = _FIRST_BEAM
    while len(pending) and beam_width <= _WIDEST_BEAM:
        nodes = beam_search(graph, queries[pending], beam_width, entry_points)
        in_range = (nodes >= 0) & (
            (points[nodes] @ queries[pending, :, None])[:, :, 0] >= threshold
        )
        linked[pending[get_parent_indices(in_range.sum(axis=1))], nodes[in_range]] = (
            True
        )
        is_saturated = 2 * in_range.sum(axis=1) >= beam_width
        pending = pending[is_saturated]
        entry_points = nodes[is_saturated]
        beam_width = 2 * beam_width
    linked[pending] = queries[pending] @ points.T >= threshold
    return linked


def _search_shard(
    targets: pa.Table, external_queries: pa.Table, width: int, threshold: float
) -> pa.Table:
    """Return ``(node, n_links, root, is_probed)`` for links within a shard or to a later shard of its cluster.

    When a shard is searched against itself, ``external_queries`` holds probes, and ``is_probed`` flags the nodes
    retrieved by their own probe.
    """
    is_self_search = (
        len(targets) > 0 and targets["piece"][0] == targets["query_piece"][0]
    )
    queries = targets if is_self_search else external_queries
    rows = pa.concat_tables(
        [side.sort_by("node") for side in (targets, queries)],
        promote_options="permissive",
    )
    num_targets = len(targets)
    node_ids = rows["node"].to_numpy()
    copies = rows["copies"].to_numpy()
    link_counts = np.zeros(len(rows), np.int64)
    roots = np.arange(len(rows))
    is_probed = np.zeros(len(rows), bool)
    if num_targets and len(queries):
        points = l2_normalise(as_matrix(rows["vector"], width))
        neighbour_ids, lengths = flatten_lists(rows["neighbours"])
        neighbour_idx = pd.Index(node_ids[:num_targets]).get_indexer(neighbour_ids)
        edges = build_adjacency_lists(
            len(rows),
            get_parent_indices(lengths)[neighbour_idx >= 0],
            neighbour_idx[neighbour_idx >= 0],
        )
        graph = build_search_graph(points[:num_targets], edges[:num_targets])
        if is_self_search and len(external_queries):
            probes = l2_normalise(as_matrix(external_queries["vector"], width))
            no_entry_points = np.empty((len(external_queries), 0), np.int32)
            is_source_node = (
                external_queries["node"].to_numpy()[:, None] == node_ids[:num_targets]
            )
            is_probed[:num_targets] = (
                _range_search(
                    graph, points[:num_targets], probes, no_entry_points, threshold
                )
                & is_source_node
            ).any(axis=0)
        # Avoid double counting: count each pair only in its lowest shared cluster, and in one direction.
        clusters = flatten_lists(rows["clusters"])[0].to_numpy().reshape(len(rows), -1)
        lower_clusters = np.where(
            clusters < rows["cluster"][0].as_py(), clusters, -1 - roots[:, None]
        )

        for batch in slice_by_cost(
            np.full(len(queries), num_targets + _WIDEST_BEAM * width), _VALUES_PER_BATCH
        ):
            query_idx = np.arange(num_targets, len(rows))[batch]
            linked = _range_search(
                graph,
                points[:num_targets],
                points[query_idx],
                edges[query_idx],
                threshold,
            )
            src, dst = np.nonzero(
                np.tril(linked, batch.start - 1) if is_self_search else linked
            )
            src = query_idx[src]
            for lower_cluster in lower_clusters.T:
                not_shared = (lower_clusters[dst] != lower_cluster[src, None]).all(
                    axis=1
                )
                src, dst = src[not_shared], dst[not_shared]
            np.add.at(link_counts, src, copies[dst])
            np.add.at(link_counts, dst, copies[src])
            roots = label_connected_components(len(rows), roots[src], roots[dst])[roots]
    result = pa.table(
        {
            "node": node_ids,
            "n_links": link_counts,
            "root": node_ids[roots],
            "is_probed": is_probed,
        }
    )
    return result.filter((link_counts > 0) | is_probed)


def _search_links(
    members: DataFrame,
    probes: DataFrame,
    width: int,
    threshold: float,
    settings: GraphSettings,
    workspace: Workspace,
) -> DataFrame:
    """Search each shard's graph for links within the shard and to later shards of the same cluster."""
    with_neighbours = members.join(
        workspace.lookup(
            _merge_neighbour_lists(members.where(F.isnull("crowd")), width, settings)
        ),
        "node",
        "left",
    )
    tile_keys = ["cluster", "target_piece", "query_piece"]
    shard_id = F.col("piece")
    query_shards = F.when(F.isnull("crowd"), F.sequence(shard_id, F.col("pieces") - 1))
    target_shards = F.when(
        shard_id > 0, F.sequence(F.lit(0), F.least(shard_id, F.col("graphs")) - 1)
    )

    def with_tile_keys(df: DataFrame, target: Column, query: Column) -> DataFrame:
        return df.withColumn("target_piece", target).withColumn("query_piece", query)

    query_rows = with_tile_keys(
        with_neighbours, F.explode(target_shards), shard_id
    ).unionByName(with_tile_keys(probes, shard_id, shard_id), True)
    sides = (
        with_tile_keys(with_neighbours, shard_id, F.explode(query_shards)),
        query_rows,
    )
    num_partitions = get_parallelism(members.sparkSession)
    targets, queries = (
        side.toDF(*side.columns)
        .repartition(num_partitions, *tile_keys)
        .groupBy(*tile_keys)
        for side in sides
    )

    def search_tile(tile_targets: pa.Table, tile_queries: pa.Table) -> pa.Table:
        return _search_shard(tile_targets, tile_queries, width, threshold)

    return targets.cogroup(queries).applyInArrow(
        search_tile, "node bigint, n_links bigint, root bigint, is_probed boolean"
    )


def _true_link_counts(
    nodes: DataFrame, audited: np.ndarray, points: np.ndarray, threshold: float
) -> np.ndarray:
    """Count by brute force the other distinct vectors linked to each audited node, and the rows they represent."""
    broadcast = nodes.sparkSession.sparkContext.broadcast((points, audited))
    width = points.shape[1]

    def count_links(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        points, audited_ids = broadcast.value
        counts = np.zeros((2, len(points)), np.int64)
        for batch in batches:
            for rows in (
                batch[row_slice]
                for row_slice in slice_by_cost(
                    np.full(len(batch), len(points)), _VALUES_PER_BATCH
                )
            ):
                linked = (
                    points @ l2_normalise(as_matrix(rows["vector"], width)).T
                    >= threshold
                )
                src, dst = np.divmod(np.flatnonzero(linked), len(rows))
                not_self = rows["node"].to_numpy()[dst] != audited_ids[src]
                counts[0] += np.bincount(src[not_self], minlength=len(points))
                np.add.at(counts[1], src, rows["copies"].to_numpy()[dst] * not_self)
        return counts.ravel()

    totals = sum_over_tasks(nodes, count_links, 2 * len(audited)).reshape(2, -1)
    broadcast.destroy()
    return totals


def _sample_nodes(nodes: DataFrame, count: int, size: int) -> pa.Table:
    """Sample up to ``size`` of the ``count`` nodes in random order. Only about twice that many rows are sorted."""
    sample_key = F.xxhash64("node", F.lit("sample")) / 2.0**64 + 0.5
    return (
        nodes.where(sample_key < (2 * size + 50) / count)
        .orderBy(sample_key)
        .limit(size)
        .toArrow()
    )


def _sample_ground_truth(
    nodes: DataFrame,
    count: int,
    dense_centres: np.ndarray,
    threshold: float,
    settings: DedupSettings,
) -> DataFrame:
    """Return ``(node, truth, kind)`` for a uniform sample of linked nodes from each stratum.

    ``truth`` is the exact number of linked rows, and ``kind`` is the stratum.
    """
    samples = {stratum: [] for stratum in (_FEW_LINKS, _MANY_LINKS, _IN_CORE)}
    max_per_stratum = max(settings.audit_rows, settings.sparse_rows)
    for batch in (
        _sample_nodes(nodes, count, settings.max_audit_rows)
        .combine_chunks()
        .to_batches(settings.audit_rows)
    ):
        node_ids, points = batch["node"].to_numpy(), l2_normalise(
            as_matrix(batch["vector"], dense_centres.shape[1])
        )
        degrees, true_counts = _true_link_counts(nodes, node_ids, points, threshold)
        in_core = (points @ dense_centres.T >= _core_cosine_threshold(threshold)).any(
            axis=1
        )
        strata = np.select(
            [in_core, degrees >= _MIN_CROWD], [_IN_CORE, _MANY_LINKS], _FEW_LINKS
        )
        for stratum, sample in samples.items():
            selected = np.flatnonzero((strata == stratum) & (degrees > 0))[
                : max_per_stratum - len(sample)
            ]
            sample.extend(
                (int(node_ids[row]), int(true_counts[row]), stratum) for row in selected
            )
        if len(samples[_FEW_LINKS]) >= settings.sparse_rows:
            break
    audited = pd.DataFrame(
        chain(*samples.values()), columns=["node", "truth", "kind"]
    ).astype(np.int64)
    return nodes.sparkSession.createDataFrame(
        pa.Table.from_pandas(audited, preserve_index=False)
    )


def _lowest_recall(links: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the lowest mean per-node recall across the audit strata."""
    recall_by_stratum = (
        links.join(F.broadcast(ground_truth), "node")
        .groupBy("kind")
        .agg(F.sum(F.col("n_links") / F.col("truth")))
    )
    recall_sums = dict(recall_by_stratum.collect())
    sizes = ground_truth.groupBy("kind").count().collect()
    return min(
        (round(recall_sums.get(stratum, 0) / size, 9) for stratum, size in sizes),
        default=None,
    )


def _find_and_audit_links(
    nodes: DataFrame, threshold: float, settings: DedupSettings, workspace: Workspace
) -> tuple[DataFrame, float | None, float | None]:
    """Return the links, audit recall and probe recall. A recall is None if there is nothing to measure it on."""
    spark = nodes.sparkSession
    count, width = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return (
            spark.createDataFrame([], "node bigint, n_links bigint, root bigint"),
            None,
            None,
        )
    sample = _sample_nodes(nodes, count, settings.sample_rows)
    sampled_points = l2_normalise(as_matrix(sample["vector"], width))
    dense_centres = _find_dense_centres(sampled_points, threshold)
    ground_truth = _sample_ground_truth(
        nodes, count, dense_centres, threshold, settings
    )
    probes = _generate_probes(
        sample, dense_centres, threshold, settings.probe_rows if threshold < 1 else 0
    )

    while True:
        # Target two thirds of a shard per cluster so that few clusters need to be split.
        num_clusters = max(
            math.ceil(1.5 * count * settings.overlap / settings.shard_rows),
            settings.overlap + 1,
        )
        codebooks = _train_codebooks(sampled_points, num_clusters)
        assignments = workspace.table(
            _placed(nodes, codebooks, dense_centres, threshold, settings.overlap)
        )
        probe_assignments = _placed(
            spark.createDataFrame(probes),
            codebooks,
            dense_centres[:0],
            threshold,
            settings.overlap,
        )
        members = _assign_clusters(
            assignments,
            workspace.table(probe_assignments),
            settings.shard_rows,
            workspace,
        )
        graph_links = _search_links(
            *members, width, threshold, settings.graph, workspace
        )
        links = workspace.table(
            graph_links.unionByName(
                _compute_core_links(assignments, workspace), allowMissingColumns=True
            )
        )
        audit_recall = _lowest_recall(links, ground_truth)
        probe_recall = (
            links.where("is_probed").select("node").distinct().count() / len(probes)
            if len(probes)
            else None
        )
        worst_recall = min(
            (recall for recall in (audit_recall, probe_recall) if recall is not None),
            default=1,
        )
        at_max_overlap = settings.overlap >= settings.max_overlap
        if worst_recall >= settings.min_recall and (
            at_max_overlap or audit_recall is None or audit_recall >= settings.recall
        ):
            return links, audit_recall, probe_recall
        if at_max_overlap:
            raise RuntimeError(
                f"the audited recall is only {worst_recall:.3f}; raise shard_rows or max_overlap"
            )
        settings = settings._replace(overlap=2 * settings.overlap)


def embedding_components(
    vectors: DataFrame,
    threshold: float = 0.9,
    settings: DedupSettings = DedupSettings(),
) -> DataFrame:
    """Group ``(vec_id, embedding)`` rows into connected components of near-duplicates.

    Returns ``(vec_id, n_links, component_id, kept, audit_recall, probe_recall)`` for every input row.

    Rows are linked if the search finds their cosine similarity to be at least ``threshold``; there are no false
    positives. A component is identified by its smallest id (nulls last), and the row with that id is kept.
    ``audit_recall`` is the lowest mean recall across the audit strata (see :class:`DedupSettings`), or null if no
    audited vector is linked to a different vector. ``probe_recall`` is the fraction of probes that retrieved their
    source vector, or null if all vectors are in dense cores.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked. Shorter vectors are
    zero-padded. Identical vectors, including duplicate rows, are always linked and are queried only once. Other
    columns are ignored regardless of their names, and empty input produces empty output.
    """
    rows = assign_row_ids(vectors.select("vec_id", "embedding"), "vec_id").select(
        "row_id", "row.*"
    )
    valid_rows = rows.where(is_valid_vector(F.col("embedding"))).select(
        "*", fingerprint("embedding")
    )
    with Workspace(vectors.sparkSession) as workspace:
        distinct_vectors = valid_rows.groupBy("content").agg(
            F.min("row_id").alias("node"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("vector"),
        )
        nodes = workspace.table(distinct_vectors)
        links, *recalls = _find_and_audit_links(
            nodes.drop("content"), threshold, settings, workspace
        )
        link_counts = nodes.join(
            links.groupBy("node").agg(F.sum("n_links").alias("others")), "node", "left"
        )
        link_counts = link_counts.select(
            "content",
            "node",
            (F.col("copies") - 1 + F.zeroifnull("others")).alias("n_links"),
        )
        members = join_lookup(
            valid_rows.select("row_id", "content"),
            workspace.table(link_counts),
            ["content"],
            salt_by=["row_id"],
        )
        members = workspace.table(members.drop("content"))
        rows_with_counts = (
            rows.join(members, "row_id", "left")
            .select("row_id", "vec_id", "n_links")
            .fillna({"n_links": 0})
        )
        forest = links.select("node", "root").union(members.select("row_id", "node"))
        components = with_components(rows_with_counts, "vec_id", forest).drop("row_id")
        recall_columns = (F.lit(recall).cast("double") for recall in recalls)
        return materialize(
            components.withColumns(
                dict(zip(("audit_recall", "probe_recall"), recall_columns))
            )
        )
