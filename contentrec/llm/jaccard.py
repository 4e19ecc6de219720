"""Exact Jaccard similarity self-join on word shingles using prefix filtering (Xiao et al., 2008).

Each document's shingles are sorted by ascending document frequency. Any pair that meets the threshold must then
share a shingle in a short prefix, so the join uses only prefix shingles that occur in more than one document.
Candidate pairs go through the length, positional and suffix filters, and each remaining pair is verified once
against the full sets.

Three optimizations avoid quadratic cost on large groups of duplicates. Identical sets are deduplicated before the
join. Each document in a posting list is first compared only with that list's most central document. After that,
only pairs that are not yet connected are considered, which leaves the connected components unchanged.

Shingles are compared as 64-bit hashes.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentrec.batches import (
    to_list_array,
    flatten_lists,
    lengths_to_offsets,
    get_parent_indices,
    slice_by_cost,
)
from contentrec.llm.rows import assign_row_ids, unpacked, with_components
from contentrec.llm.settings import prefer_small_arrow_batches, release_freed_memory
from contentrec.llm.words import split_words, iter_text_batches, hash_windows
from contentrec.operators.components import clusters
from contentrec.operators.exchange import (
    BUNDLES,
    Exchange,
    group_round_robin,
    decode_responses,
)
from contentrec.operators.skew import ROWS_PER_SALT, join_lookup
from contentrec.session import prompt_shuffle_cleanup
from contentrec.sources.scratch import Workspace, materialize_lookup, materialize
from contentrec.sources.tables import create_empty_df

BLOCK_BYTES = 4 * 2**20

_BYTES_PER_ROW = 256
_BLOCKS_PER_SHARD = 2
_SIGNATURE_WORDS = 16
_SUFFIX = [f"suffix_{word}" for word in range(_SIGNATURE_WORDS)]
_MIN_CROWD = 200
_SHINGLES_PER_SLICE = 2**17


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingles. A text with fewer than ``width`` words forms one shingle."""
    words = split_words(texts, lower=True)
    hashes = words.hashes()
    shingles, sets = hash_windows(hashes, width), []
    for start, count in zip(
        lengths_to_offsets(words.counts).tolist(), words.counts.tolist()
    ):
        if count >= width:
            doc_shingles = np.sort(shingles[start : start + count - width + 1])
            sets.append(
                doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
            )
        else:
            sets.append(hash_windows(hashes[start : start + count], max(count, 1)))
    return sets


def _signature_bits(shingles: np.ndarray) -> np.ndarray:
    return shingles >> 32 & (64 * _SIGNATURE_WORDS - 1)


def _compute_signature(shingles: np.ndarray) -> bytes:
    """Return a parity bitmap with one bit per hash bucket, set if the bucket has an odd number of shingles."""
    parity = np.bincount(_signature_bits(shingles), minlength=64 * _SIGNATURE_WORDS) & 1
    return np.packbits(parity, bitorder="little").tobytes()


def _to_list_column(arrays: list[np.ndarray]) -> pa.Array:
    return to_list_array(
        np.concatenate(arrays), np.array([len(array) for array in arrays])
    )


def _build_block_shingle_sets(block: pa.Table, width: int) -> list[np.ndarray]:
    return [
        shingles
        for batch in iter_text_batches(block.to_batches())
        for shingles in _build_shingle_sets(batch["text"], width)
    ]


def _compute_prefix(
    shingles: np.ndarray, holders: np.ndarray, threshold: Fraction
) -> tuple:
    """Return the number of shingles unique to this row, the rest of the prefix, the signature of all shared
    shingles, and the prefix position where hot shingles start. ``holders`` gives each shingle's document frequency.
    """
    prefix_length = (
        len(shingles)
        * (threshold.denominator - threshold.numerator)
        // threshold.denominator
        + 1
    )
    n_singletons = np.count_nonzero(holders == 1)
    if n_singletons >= prefix_length:
        return n_singletons, shingles[:0], None, prefix_length
    order = np.argsort(holders, kind="stable")
    shared = shingles[order[n_singletons:]]
    return (
        n_singletons,
        shared[: prefix_length - n_singletons],
        _compute_signature(shared),
        np.count_nonzero(holders[order[:prefix_length]] <= _MIN_CROWD),
    )


def _build_set_profiles(
    texts: DataFrame, width: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Compute the ``size``, ``digest`` and :func:`_compute_prefix` fields of each row's shingle set.

    Document frequencies are counted per block and summed across blocks. Any globally consistent shingle order gives
    the exact result, so 32-bit hashes suffice for counting: collisions can overcount but never undercount.
    """
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _BYTES_PER_ROW)).first()[
            0
        ]
        or 0
    )
    n_blocks = max(
        texts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes / block_bytes),
    )
    blocks = texts.withColumn("block", F.pmod(F.xxhash64("row_id"), F.lit(n_blocks)))
    exchange = Exchange(
        n_blocks, math.ceil(n_blocks / _BLOCKS_PER_SHARD), key_kind=np.uint32
    )

    def count_shingles(block: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(_build_block_shingle_sets(block, width)), return_counts=True
        )
        # Use floats because a narrow integer type could overflow when the counts are summed.
        return exchange.bundles(
            block["block"][0].as_py(), shingles, doc_freqs.astype(np.float32)
        )

    def build_profiles(block: pa.Table, responses: pa.Table) -> pa.Table:
        sets = _build_block_shingle_sets(block, width)
        sizes = np.array(list(map(len, sets)))
        inverse = np.unique(np.concatenate(sets), return_inverse=True)[1]
        doc_freqs = np.split(
            decode_responses(responses, np.float32)[inverse],
            lengths_to_offsets(sizes)[1:-1],
        )
        n_singletons, prefixes, signatures, n_rare = zip(
            *(_compute_prefix(*args, threshold) for args in zip(sets, doc_freqs))
        )
        return pa.table(
            {
                "row_id": block["row_id"],
                "doc_id": block["doc_id"],
                "size": sizes,
                "digest": [
                    blake2b(shingles, digest_size=16).digest() for shingles in sets
                ],
                "n_own": np.array(n_singletons, np.int64),
                "prefix": _to_list_column(prefixes),
                "signature": pa.array(signatures, pa.binary()),
                "n_rare": np.array(n_rare, np.int64),
            }
        )

    global_counts = exchange.summed(
        group_round_robin(blocks, "block", n_blocks).applyInArrow(
            count_shingles, BUNDLES
        ),
        np.float32,
    )
    cogrouped = group_round_robin(blocks, "block", n_blocks).cogroup(
        group_round_robin(global_counts, "block", n_blocks)
    )
    profile_schema = "size bigint, digest binary, n_own bigint, prefix array<bigint>, signature binary, n_rare bigint"
    return cogrouped.applyInArrow(
        build_profiles, f"row_id bigint, doc_id bigint, {profile_schema}"
    )


def _expand_prefix_positions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Emit the shingle, previous shingle and suffix signature for each requested prefix position."""
    for batch in batches:
        for row_slice in slice_by_cost(
            batch["prefix"].value_lengths().to_numpy(), _SHINGLES_PER_SLICE
        ):
            rows = batch[row_slice]
            (prefixes, lengths), (positions, position_counts) = flatten_lists(
                rows["prefix"]
            ), flatten_lists(rows["positions"])
            shingles = prefixes.to_numpy()
            row_idx = get_parent_indices(position_counts)
            word, bit = np.divmod(_signature_bits(shingles), 64)
            bit_masks = np.zeros((_SIGNATURE_WORDS, len(shingles) + 1), np.int64)
            bit_masks[word, np.arange(len(shingles)) + 1] = 1 << bit
            prefix_xor = np.bitwise_xor.accumulate(bit_masks, axis=1)
            start = lengths_to_offsets(lengths)[row_idx]
            flat_idx = start + positions.to_numpy() - rows["n_own"].to_numpy()[row_idx]
            signatures = np.frombuffer(
                b"".join(rows["signature"].to_pylist()), "<i8"
            ).reshape(len(rows), -1)
            columns = {
                "node": rows["node"].take(row_idx),
                "size": rows["size"].take(row_idx),
                "position": positions,
                "shingle": shingles[flat_idx],
                "previous": pa.array(shingles[flat_idx - 1], mask=flat_idx == start),
            }
            yield pa.record_batch(
                columns
                | dict(
                    zip(
                        _SUFFIX,
                        signatures[row_idx].T
                        ^ prefix_xor[:, start]
                        ^ prefix_xor[:, flat_idx],
                    )
                )
            )
    release_freed_memory()


def _add_other_prefix(rows: DataFrame, *shared: str) -> DataFrame:
    return rows.toDF(
        *(name if name in shared else f"other_{name}" for name in rows.columns)
    )


class _PrefixJoin:
    """Intermediate tables of a prefix-filter join. A node is the first row with a given shingle set."""

    def __init__(
        self,
        records: DataFrame,
        width: int,
        threshold: float,
        block_bytes: int,
        workspace: Workspace,
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1], and a shingle must have a word"
            )
        prefer_small_arrow_batches(records.sparkSession)
        self.width = width
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.work = workspace
        self.texts = records.select(
            "row_id", F.col("row.doc_id").cast("bigint").alias("doc_id"), "row.text"
        )
        self.profiles = workspace.table(
            _build_set_profiles(self.texts, width, self.threshold, block_bytes)
        )

        non_empty = self.profiles.filter(F.col("size") > 0)
        digest_groups = non_empty.groupBy("digest").agg(
            F.min("row_id").alias("node"), F.max("row_id").alias("last")
        )
        representatives = workspace.table(
            digest_groups.filter(F.col("node") < F.col("last")).drop("last")
        )
        members = join_lookup(
            non_empty, representatives, ["digest"], "left", salt_by=["row_id"]
        )
        self.members = members.withColumn("node", F.coalesce("node", "row_id"))
        self.postings = workspace.table(
            self._shared_postings(self.members.filter(F.col("node") == F.col("row_id")))
        )

    def _sizes_fit(self, size: Column, other_size: Column) -> Column:
        """Return whether two set sizes pass the length filter."""
        return (
            F.least(size, other_size) * self.threshold.denominator
            >= F.greatest(size, other_size) * self.threshold.numerator
        )

    def _is_enough(self, overlap: Column) -> Column:
        """Return whether sets of ``size`` and ``other_size`` with this overlap meet the threshold."""
        union_size = F.col("size") + F.col("other_size") - overlap
        return (
            overlap * self.threshold.denominator
            >= union_size * self.threshold.numerator
        )

    def _passes_filters(self) -> Column:
        """Return whether two sets can meet the threshold, assuming this is their first common shingle."""
        suffix_size = F.col("size") - F.col("position")
        other_suffix_size = F.col("other_size") - F.col("other_position")
        # Each differing parity bit implies a shingle that is in only one of the two suffixes.
        hamming_distance = sum(
            F.bit_count(F.col(name).bitwiseXOR(F.col(f"other_{name}")))
            for name in _SUFFIX
        )
        length_filter = self._sizes_fit(F.col("size"), F.col("other_size"))
        positional_filter = self._is_enough(F.least(suffix_size, other_suffix_size))
        suffix_filter = self._is_enough(
            F.shiftright(suffix_size + other_suffix_size - hamming_distance, 1)
        )
        return length_filter & positional_filter & suffix_filter

    def _shared_postings(self, nodes: DataFrame) -> DataFrame:
        """Return ``(shingle, node, size, position)`` for prefix shingles that a set of compatible size may share.

        Hot shingles are assumed to be shared, so their postings need not be shuffled to a single partition.
        """
        postings = nodes.select(
            "node",
            "size",
            "n_own",
            "n_rare",
            F.posexplode("prefix").alias("place", "shingle"),
        )
        postings = postings.withColumn(
            "position", (F.col("n_own") + F.col("place")).cast("int")
        )
        postings = postings.withColumn(
            "salt", F.when(F.col("position") >= F.col("n_rare"), F.col("node"))
        )
        size_window = Window.partitionBy("shingle", "salt").orderBy("size")
        prev_fits, next_fits = (
            self._sizes_fit(F.col("size"), offset_fn("size", 1, 0).over(size_window))
            for offset_fn in (F.lag, F.lead)
        )
        flagged = postings.withColumn(
            "is_shared", F.col("salt").isNotNull() | prev_fits | next_fits
        )
        return flagged.filter("is_shared").select("shingle", "node", "size", "position")

    def _described(self, places: DataFrame) -> DataFrame:
        """Compute the columns required by the filters for each distinct ``(node, position)``."""
        node_positions = self.work.lookup(
            places.groupBy("node").agg(F.collect_set("position").alias("positions"))
        )
        profiles = self.profiles.select(
            F.col("row_id").alias("node"), "size", "n_own", "prefix", "signature"
        )
        suffix_schema = ", ".join(f"{name} bigint" for name in _SUFFIX)
        schema = f"node bigint, size bigint, position int, shingle bigint, previous bigint, {suffix_schema}"
        return profiles.join(node_positions, "node").mapInArrow(
            _expand_prefix_positions, schema
        )

    def central_pairs(self) -> DataFrame:
        """Return candidates pairing each node in a posting list with the node that has the lowest prefix position."""
        centrality = F.shiftleft(F.col("position").cast("bigint"), 40) + F.pmod(
            "node", F.lit(2**40)
        )
        central_nodes = self.postings.groupBy("shingle").agg(
            F.min_by("node", centrality).alias("other_node"),
            F.min("position").alias("other_position"),
        )
        matches = join_lookup(
            self.postings, self.work.table(central_nodes), ["shingle"], salt_by=["node"]
        )
        matches = matches.filter(F.col("node") != F.col("other_node"))
        min_positions = [
            F.min(name).alias(name) for name in ("position", "other_position")
        ]
        pairs = self.work.table(
            matches.groupBy("node", "other_node").agg(*min_positions)
        )
        stacked_endpoints = F.stack(
            F.lit(2), "node", "position", "other_node", "other_position"
        ).alias("node", "position")
        endpoints = self.work.table(self._described(pairs.select(stacked_endpoints)))
        enriched_pairs = join_lookup(
            pairs,
            _add_other_prefix(endpoints),
            ["other_node", "other_position"],
            salt_by=["node"],
        )
        return self._distinct_pairs(
            enriched_pairs.join(endpoints, ["node", "position"]).filter(
                self._passes_filters()
            )
        )

    def unconnected_pairs(self, groups: DataFrame) -> DataFrame:
        """Return all candidate pairs not already connected by ``(node, group)``. Long posting lists are salted."""
        postings = self.postings.join(self.work.lookup(groups), "node", "left")
        postings = postings.withColumn("group", F.coalesce("group", "node"))
        group_counts = postings.groupBy("shingle", "group").count().groupBy("shingle")
        cross_group_shingles = group_counts.agg(
            F.count("*").alias("groups"),
            F.max_by("group", "count").alias("largest"),
            F.ceil(F.sum("count") / ROWS_PER_SALT).alias("blocks"),
        )
        cross_group_shingles = self.work.table(
            cross_group_shingles.filter(F.col("groups") > 1).drop("groups")
        )
        positions = self.work.table(
            join_lookup(postings, cross_group_shingles, ["shingle"], salt_by=["node"])
        )
        enriched_postings = self.work.table(
            self._described(positions).join(
                positions.drop("shingle", "size"), ["node", "position"]
            )
        )

        probes = enriched_postings.filter(F.col("group") != F.col("largest"))
        probes = probes.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        salted_postings = _add_other_prefix(
            enriched_postings.withColumn("salt", F.pmod(F.xxhash64("node"), "blocks")),
            "shingle",
            "salt",
        )
        is_canonical_order = (F.col("other_group") == F.col("largest")) | (
            F.col("group") < F.col("other_group")
        )
        may_be_first_match = F.coalesce(
            F.col("previous") != F.col("other_previous"), F.lit(True)
        )
        matches = probes.join(salted_postings, ["shingle", "salt"])
        return self._distinct_pairs(
            matches.filter(
                is_canonical_order & may_be_first_match & self._passes_filters()
            )
        )

    @staticmethod
    def _distinct_pairs(pairs: DataFrame) -> DataFrame:
        node_cols = ("node", "other_node")
        return (
            pairs.select(F.least(*node_cols), F.greatest(*node_cols))
            .toDF(*node_cols)
            .distinct()
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return ``(node, other_node, jaccard)`` for pairs that meet the threshold. Only candidates are shingled."""
        if pairs.isEmpty():
            return pairs.withColumn("jaccard", F.lit(0.0))
        candidate_ids = self.work.lookup(
            pairs.select(
                F.explode(F.array("node", "other_node")).alias("row_id")
            ).distinct()
        )
        width = self.width

        def shingle_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in iter_text_batches(batches):
                sets = _to_list_column(_build_shingle_sets(batch["text"], width))
                yield pa.record_batch({"node": batch["row_id"], "set": sets})
            release_freed_memory()

        texts = self.texts.join(candidate_ids, "row_id", "left_semi")
        sets = self.work.table(
            texts.mapInArrow(shingle_batches, "node bigint, set array<bigint>")
        )
        sets = sets.withColumn("size", F.size("set").cast("bigint"))
        set_pairs = join_lookup(pairs, sets, ["node"], salt_by=["other_node"])
        set_pairs = join_lookup(
            set_pairs, _add_other_prefix(sets), ["other_node"], salt_by=["node"]
        )
        overlap = F.size(F.array_intersect("set", "other_set")).cast("bigint")
        pair_overlaps = self.work.table(
            set_pairs.withColumn("overlap", overlap).drop("set", "other_set")
        )
        jaccard = F.col("overlap") / (
            F.col("size") + F.col("other_size") - F.col("overlap")
        )
        return pair_overlaps.filter(self._is_enough(F.col("overlap"))).select(
            "node", "other_node", jaccard.alias("jaccard")
        )


def _find_components(
    records: DataFrame, shingle_words: int, threshold: float, block_bytes: int
) -> DataFrame:
    with Workspace(records.sparkSession) as workspace, prompt_shuffle_cleanup(
        records.sparkSession
    ):
        join = _PrefixJoin(records, shingle_words, threshold, block_bytes, workspace)
        central_pairs = workspace.table(join.central_pairs())
        edges = join.verified(central_pairs).drop("jaccard")
        groups = clusters(edges, "node", "other_node").select(
            "node", F.col("cluster_id").alias("group")
        )
        remaining_pairs = workspace.table(
            join.unconnected_pairs(groups).join(
                central_pairs, ["node", "other_node"], "left_anti"
            )
        )
        edges = edges.union(join.verified(remaining_pairs).drop("jaccard")).union(
            join.members.select("node", "row_id")
        )
        rows = join.profiles.select(
            "row_id", "doc_id", F.col("size").alias("n_shingles")
        )
        return materialize(with_components(rows, "doc_id", edges))


def jaccard_components(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicates and return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Two rows are connected if the Jaccard similarity of their shingle sets, after ASCII lowercasing, is at least
    ``threshold``. Each connected component is identified by its smallest id, and the row with that id is kept.
    A text with fewer than ``shingle_words`` words forms one shingle; null texts and texts without words match
    nothing. Repeated rows are treated like any other duplicates, and null ids sort last. A very long text is
    shingled in full, so its block can exceed ``block_bytes`` by that much; block size never affects the result.
    Other columns are ignored regardless of name, and empty input produces empty output.
    """
    return _find_components(
        assign_row_ids(documents, "doc_id"), shingle_words, threshold, block_bytes
    ).drop("row_id")


class JaccardPairs(NamedTuple):
    """Result of :func:`jaccard_pairs`. Rows with equal sets form an equivalence class, identified by its first row.

    ``members``  ``(doc_id, class_id)`` for every row with at least one word.
    ``pairs``    ``(class_id, other_class_id, jaccard)`` for every matching pair of classes, smaller id first.
    """

    members: DataFrame
    pairs: DataFrame


def jaccard_pairs(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> JaccardPairs:
    """Return all matching pairs as defined by :func:`jaccard_components`, collapsing identical sets into classes.

    A class's id is the id of its first row if all ids are unique and non-null, and otherwise that row's rank.
    """
    spark = documents.sparkSession
    with Workspace(spark) as workspace, prompt_shuffle_cleanup(spark):
        join = _PrefixJoin(
            assign_row_ids(documents, "doc_id"),
            shingle_words,
            threshold,
            block_bytes,
            workspace,
        )
        edges = join.verified(
            workspace.table(
                join.unconnected_pairs(
                    create_empty_df(spark, "node bigint, group bigint")
                )
            )
        )
        members = join.members.select("doc_id", F.col("node").alias("class_id"))
        return JaccardPairs(
            materialize(members),
            materialize(edges.toDF("class_id", "other_class_id", "jaccard")),
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that :func:`jaccard_components` marks as kept, with all their original columns."""
    records = assign_row_ids(documents, "doc_id")
    duplicate_ids = (
        _find_components(records, shingle_words, threshold, block_bytes)
        .filter(~F.col("kept"))
        .select("row_id")
    )
    return unpacked(
        records.join(materialize_lookup(duplicate_ids), "row_id", "left_anti")
    )
