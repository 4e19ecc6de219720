"""Keyed aggregations and joins over blocks of rows stored as arrays.

A block of documents has a few hundred thousand distinct words or shingles, each keyed by a 64-bit hash. Instead
of shuffling one row per key, it sends one *bundle* (a row of packed arrays) to each shard of the key range and
receives a response with values in the same order. Each key is therefore shuffled once per block regardless of its
frequency, the full key table is never broadcast or collected, and scaling up only adds blocks and shards.

A hot key present in every block still reaches its shard once per block. With very many blocks, an intermediate
aggregation stage limits this fan-in: each *relay* combines the bundles of a bounded number of blocks.
"""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from contentrec.batches import to_binary_array, flatten_lists, from_binary_array
from contentrec.functions.lists import array_literal
from contentrec.session import get_parallelism
from contentrec.sources.scratch import Workspace

BUNDLES = "block bigint, shard bigint, keys binary, values binary"
ANSWERS = "block bigint, shard bigint, values binary"

BLOCKS_PER_RELAY = 2**16
ROWS_PER_GROUP = 2**20

# With many groups, use more tasks than the session's parallelism to keep each task's sort small.
_GROUPS_PER_TASK, _MAX_TASKS = 16, 200_000
# Candidate surrogate keys per group; large enough that every bucket gets a key for each of its groups.
_ALIASES_PER_GROUP = 64


def _tasks_for(spark: SparkSession, groups: int) -> int:
    return max(
        1,
        min(groups, get_parallelism(spark)),
        min(groups // _GROUPS_PER_TASK, _MAX_TASKS),
    )


def group_round_robin(rows: DataFrame, number: str, count: int) -> GroupedData:
    """Group by the id column ``number``, partitioning its ``count`` groups round-robin without coalescing."""
    num_tasks = _tasks_for(rows.sparkSession, count)
    # toDF assigns new column ids so that two groupings of the same DataFrame can be cogrouped.
    with_task = rows.toDF(*rows.columns).withColumn(
        "task", F.pmod(number, F.lit(num_tasks)).cast("int")
    )
    return with_task.repartitionById(num_tasks, "task").groupBy("task", number)


class MaterializedGroups:
    """Numbered groups written once to a bucketed table, so that repeated cogroups do not reshuffle them."""

    def __init__(self, rows: DataFrame, number: str, count: int, workspace: Workspace):
        self._tasks = num_tasks = _tasks_for(rows.sparkSession, count)
        # Spark assigns buckets by hash, so use surrogate keys whose hashes distribute the groups round-robin.
        bucket = F.pmod(F.hash("id"), F.lit(num_tasks))
        rank = F.row_number().over(Window.partitionBy(bucket).orderBy("id")) - 1
        candidates = rows.sparkSession.range(_ALIASES_PER_GROUP * count).select(
            (bucket + num_tasks * rank).alias("at"), "id"
        )
        surrogate_keys = [
            key for _, key in sorted(candidates.where(F.col("at") < count).collect())
        ]
        self._alias = F.get(
            array_literal(surrogate_keys, "bigint"), F.col(number).cast("int")
        )
        self._rows = workspace.bucketed(
            rows.withColumn("alias", self._alias), "alias", num_tasks
        )

    def meet(
        self,
        other: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup with ``other`` on the group id and apply ``func`` to each pair of groups."""
        partitioned = other.withColumn("alias", self._alias).repartition(
            self._tasks, "alias"
        )
        return (
            self._rows.groupBy("alias")
            .cogroup(partitioned.groupBy("alias"))
            .applyInArrow(func, schema)
        )


def group_count(spark: SparkSession, rows: int) -> int:
    """Return a group count for ``rows`` rows that bounds group size and is a multiple of the core count."""
    cores = spark.sparkContext.defaultParallelism
    return cores * max(1, math.ceil(rows / ROWS_PER_GROUP / cores))


def _coalesce_tables(tables: Iterator[pa.Table], size: int) -> Iterator[pa.Table]:
    buffer, count = [], 0
    for table in tables:
        buffer.append(table)
        count += len(table)
        if count >= size:
            combined = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            count = 0
            yield combined
    if count:
        yield pa.concat_tables(buffer).combine_chunks()


def apply_in_groups(
    rows: DataFrame,
    groups: int,
    reduce_func: Callable[[pa.Table], pa.Table],
    schema: str,
    map_func: Callable[[pa.RecordBatch], pa.Table] = pa.table,
) -> DataFrame:
    """Apply ``map_func`` to each batch, group by the ``group`` id column, and apply ``reduce_func`` to each group.

    Intended for large numbers of narrow rows. They are shuffled in compressed columnar bundles, so repeated
    values add almost no overhead and Spark only has to sort the bundles.
    """

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_tables(map(map_func, batches), ROWS_PER_GROUP // 2):
            group_ids = table["group"].to_numpy()
            table = table.drop_columns("group")
            order = np.argsort(group_ids, kind="stable")
            for indices in np.split(
                order, np.flatnonzero(np.diff(group_ids[order])) + 1
            ):
                sink = pa.BufferOutputStream()
                pq.write_table(
                    table.take(indices),
                    sink,
                    compression="zstd",
                    write_statistics=False,
                )
                yield pa.record_batch(
                    {
                        "group": [int(group_ids[indices[0]])],
                        "rows": [sink.getvalue().to_pybytes()],
                    }
                )

    def reduce_group(bundles: pa.Table) -> pa.Table:
        tables = (
            pq.ParquetFile(content.as_buffer()).read(use_threads=False)
            for content in bundles["rows"]
        )
        return reduce_func(pa.concat_tables(tables).combine_chunks())

    serialized = rows.mapInArrow(serialize_groups, "group bigint, rows binary")
    return group_round_robin(serialized, "group", groups).applyInArrow(
        reduce_group, schema
    )


def sums_by_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the sum of ``values`` rows per key, and each input key's index in the unique keys."""
    inverse, unique_keys = pd.factorize(keys)
    sums = np.zeros((*values.shape[:0:-1], len(unique_keys)), values.dtype)
    for total, column in zip(np.atleast_2d(sums), np.atleast_2d(values.T)):
        np.add.at(total, inverse, column)
    return unique_keys, np.ascontiguousarray(sums.T), inverse


def serialize_state(block: int, state: dict) -> pa.Table:
    """Pickle a block's local arrays into a row with a null shard, to be written alongside its bundles."""
    null_cols = {"shard": pa.nulls(1, pa.int64()), "keys": pa.nulls(1, pa.binary())}
    return pa.table(
        {
            "block": [block],
            **null_cols,
            "values": [pickle.dumps(state, pickle.HIGHEST_PROTOCOL)],
        }
    )


def deserialize_state(values: pa.Scalar) -> dict:
    """Unpickle the arrays from the ``values`` of a row produced by :func:`serialize_state`."""
    return pickle.loads(values.as_buffer())


def compress(content: bytes | pa.Buffer) -> bytes:
    """Compress ``content`` with zstd and prefix it with its uncompressed length."""
    return len(content).to_bytes(4) + pa.compress(content, "zstd", asbytes=True)


def decompress(content: pa.Buffer) -> bytes:
    """Decompress the output of :func:`compress`."""
    return pa.decompress(
        content[4:], int.from_bytes(content[:4].to_pybytes()), "zstd", asbytes=True
    )


def _recode_values(rows: pa.Table, recode: Callable[[pa.Buffer], bytes]) -> pa.Table:
    if "values" not in rows.column_names:
        return rows
    values = pa.array(
        (recode(blob.as_buffer()) for blob in rows["values"]), pa.binary()
    )
    return rows.set_column(rows.column_names.index("values"), "values", values)


def decode_responses(responses: pa.Table, kind: DTypeLike) -> np.ndarray:
    """Decode one block's responses into an array in the order of its requested keys."""
    return from_binary_array(responses.sort_by("shard")["values"], kind)[0]


def _encode_responses(
    bundles: pa.Table, values: np.ndarray, lengths: np.ndarray
) -> pa.Table:
    return bundles.select(["block", "shard"]).append_column(
        "values", to_binary_array(values, lengths)
    )


@dataclass(frozen=True)
class Exchange:
    """A shuffle between an estimated number of ``blocks`` and equal-width ``shards`` of the key range.

    With ``key_kind=np.uint32`` only the low 32 bits of each key are sent, so keys in the same shard that share
    those bits collide. Set ``compressed`` to compress the values, which helps when they are mostly zeros.
    """

    blocks: int
    shards: int
    key_kind: DTypeLike = np.int64
    compressed: bool = False

    @property
    def relays(self) -> int:
        """The number of relays that each shard's bundles are split across."""
        return max(1, math.ceil(self.blocks / BLOCKS_PER_RELAY))

    def opened(self, rows: pa.Table) -> pa.Table:
        """Decompress the values of bundles or responses if compression is enabled."""
        return _recode_values(rows, decompress) if self.compressed else rows

    def _sealed(self, rows: pa.Table) -> pa.Table:
        return _recode_values(rows, compress) if self.compressed else rows

    def bundles(self, block: int, keys: np.ndarray, values: np.ndarray) -> pa.Table:
        """Build a block's per-shard bundles. ``keys`` must be unique and ascending, with one ``values`` row each."""
        shard_ids, lengths = np.unique(
            ((keys >> 32) + 2**31) * self.shards >> 32, return_counts=True
        )
        payload = {
            "keys": to_binary_array(keys.astype(self.key_kind), lengths),
            "values": to_binary_array(values, lengths),
        }
        return self._sealed(
            pa.table(
                {"block": np.full(len(shard_ids), block), "shard": shard_ids, **payload}
            )
        )

    def by_relay(self, bundles: DataFrame) -> GroupedData:
        """Group bundles by shard and relay, which bounds the size of each group."""
        return self._grouped(bundles, F.pmod(F.xxhash64("block"), F.lit(self.relays)))

    def summed(self, bundles: DataFrame, kind: DTypeLike) -> DataFrame:
        """Return responses with the sum of each key's values across all blocks."""

        def sum_shard(requests: pa.Table) -> pa.Table:
            keys, lengths = from_binary_array(requests["keys"], self.key_kind)
            _, sums, inverse = sums_by_key(
                keys, from_binary_array(self.opened(requests)["values"], kind)[0]
            )
            return self._sealed(_encode_responses(requests, sums[inverse], lengths))

        requests_df = bundles.select("block", "shard", "keys", "values")
        return self._relayed(
            requests_df, kind, lambda shards: shards.applyInArrow(sum_shard, ANSWERS)
        )

    def first_senders(self, bundles: DataFrame) -> DataFrame:
        """Return responses flagging, for each key, whether the block is the first in its relay to contain it."""

        def flag_first_occurrences(requests: pa.Table) -> pa.Table:
            requests = requests.sort_by("block")
            keys, lengths = from_binary_array(requests["keys"], self.key_kind)
            return _encode_responses(requests, ~pd.Index(keys).duplicated(), lengths)

        return self.by_relay(bundles.select("block", "shard", "keys")).applyInArrow(
            flag_first_occurrences, ANSWERS
        )

    def looked_up(
        self, bundles: DataFrame, table: DataFrame, kind: DTypeLike
    ) -> DataFrame:
        """Look up each key's array in a ``(key, values)`` table, returning zeros for missing keys.

        ``kind`` is the dtype of a whole array, such as ``(np.float32, (64,))``.
        """

        def look_up_shard(requests: pa.Table, lookup: pa.Table) -> pa.Table:
            keys, lengths = from_binary_array(requests["keys"], self.key_kind)
            lookup_keys, first_indices = np.unique(
                lookup["key"].to_numpy(), return_index=True
            )
            values = np.zeros(len(lookup_keys) + 1, kind)
            values[:-1] = (
                flatten_lists(lookup["values"])[0]
                .to_numpy()
                .reshape(len(lookup), values.shape[1])[first_indices]
            )
            return self._sealed(
                _encode_responses(
                    requests, values[pd.Index(lookup_keys).get_indexer(keys)], lengths
                )
            )

        shard = F.shiftright((F.shiftright("key", 32) + 2**31) * self.shards, 32)
        lookup_shards = group_round_robin(
            table.select(shard.alias("shard"), "key", "values"), "shard", self.shards
        )
        requests_df = bundles.select("block", "shard", "keys")
        return self._relayed(
            requests_df,
            kind,
            lambda shards: shards.cogroup(lookup_shards).applyInArrow(
                look_up_shard, ANSWERS
            ),
        )

    def _grouped(self, rows: DataFrame, relay: Column) -> GroupedData:
        with_relay = rows.withColumn("relay", F.col("shard") * self.relays + relay)
        return group_round_robin(with_relay, "relay", self.shards * self.relays)

    def _relayed(
        self,
        bundles: DataFrame,
        kind: DTypeLike,
        handler: Callable[[GroupedData], DataFrame],
    ) -> DataFrame:
        """Apply ``handler`` to the bundles grouped by shard. Each relay appears to it as one large block."""
        if (num_relays := self.relays) == 1:
            return handler(group_round_robin(bundles, "shard", self.shards))

        def combine_requests(requests: pa.Table) -> pa.Table:
            keys, inverse = np.unique(
                from_binary_array(requests["keys"], self.key_kind)[0],
                return_inverse=True,
            )
            payload = {"keys": keys}
            if "values" in requests.column_names:
                key_indices, sums, _ = sums_by_key(
                    inverse, from_binary_array(self.opened(requests)["values"], kind)[0]
                )
                payload["values"] = sums[np.argsort(key_indices)]
            header = {
                "block": [requests["relay"][0].as_py() % num_relays],
                "shard": requests["shard"][:1],
            }
            blobs = {
                name: to_binary_array(array, np.array([len(keys)]))
                for name, array in payload.items()
            }
            return self._sealed(pa.table(header | blobs))

        def fan_out_response(requests: pa.Table, response: pa.Table) -> pa.Table:
            keys, lengths = from_binary_array(requests["keys"], self.key_kind)
            values = decode_responses(self.opened(response), kind)[
                np.unique(keys, return_inverse=True)[1]
            ]
            return self._sealed(_encode_responses(requests, values, lengths))

        combined = self.by_relay(bundles).applyInArrow(combine_requests, bundles.schema)
        responses = self._grouped(
            handler(group_round_robin(combined, "shard", self.shards)), F.col("block")
        )
        return (
            self.by_relay(bundles)
            .cogroup(responses)
            .applyInArrow(fan_out_response, ANSWERS)
        )
