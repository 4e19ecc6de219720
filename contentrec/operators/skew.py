"""Ranking and joins for skewed data, where a single key may hold a large share of all rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentrec.session import get_parallelism
from contentrec.sources.scratch import materialize
from contentrec.sources.tables import is_broadcastable

ROWS_PER_SALT = 1_000
_SALTS_PER_TASK = 8

# A table of many narrow rows grows to about 10x its stored size when broadcast, so it gets a lower threshold.
_LOOKUP_SHARE = 0.25

# monotonically_increasing_id() starts at a multiple of this number in every partition.
_POSITIONS_PER_PARTITION = 2**33

# Caps the broadcast list of hot keys. Any key beyond the cap holds less than 1 / MAX_HOT_KEYS of
# the rows, and is joined without salting.
MAX_HOT_KEYS = 200_000


def rank_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    block_size: int,
) -> DataFrame:
    """Rank like :func:`rank_within`, but keep each block of ``block_size`` ranks of a key in one partition.

    ``part`` holds the partition id, so grouping by ``part``, key and block needs no further shuffle.
    """
    ordered = rows.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled and may change on recomputation, so materialize the positions before reuse.
    indexed = materialize(
        ordered.withColumns(
            {
                "part": F.spark_partition_id(),
                "position": F.monotonically_increasing_id(),
            }
        )
    )

    # A segment is a key's rows within one partition. Only a key that starts a partition can span several,
    # so at most two segments per partition need an offset.
    boundary_keys = indexed.filter(
        F.col("position") % _POSITIONS_PER_PARTITION == 0
    ).select(*keys)
    boundary_rows = (
        indexed.join(F.broadcast(boundary_keys), list(keys), "left_semi")
        if keys
        else indexed
    )
    key_window = Window.partitionBy(*keys)
    running_window = Window.partitionBy(*keys).orderBy("part")
    rows_before = F.sum("length").over(running_window) - F.col("length")
    segments = boundary_rows.groupBy(*keys, "part").agg(
        F.min("position").alias("start"), F.count("*").alias("length")
    )
    segments = segments.withColumn("before", rows_before)
    prev_block_end = F.col("before") + F.pmod(-F.col("before"), F.lit(block_size))
    block_start_partition = F.when(
        prev_block_end < F.col("before") + F.col("length"), F.col("part")
    )
    segments = segments.select(
        *keys,
        "part",
        (F.col("before") - F.col("start") + 1).alias("shift"),
        F.sum("length").over(key_window).alias("list_size"),
        prev_block_end.alias("open_until"),
        F.max(block_start_partition)
        .over(running_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("open_in"),
    )

    rank = F.col("position") + F.col("shift")
    with_offsets = indexed.join(F.broadcast(segments), [*keys, "part"], "left")
    block_aligned = with_offsets.withColumn(
        "part",
        F.when(rank <= F.col("open_until"), F.col("open_in")).otherwise(F.col("part")),
    )
    segment_window = Window.partitionBy("part", *keys).orderBy("position")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return block_aligned.repartitionById(_range_partition_count(rows), "part").select(
        *rows.columns,
        F.coalesce(rank, F.row_number().over(segment_window)).alias("list_rank"),
        F.coalesce("list_size", F.count("*").over(full_segment_window)).alias(
            "list_size"
        ),
        "part",
    )


def _range_partition_count(rows: DataFrame) -> int:
    aqe_partitions = rows.sparkSession.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return max(int(aqe_partitions or 0), get_parallelism(rows.sparkSession))


def rank_within(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based ``list_rank`` within its key, and the key's row count as ``list_size``.

    A plain window would sort all of a key's rows in one task. Here the rows are range-partitioned by ``keys``
    and ``order_by`` together, so a hot key spans many partitions. Each partition ranks its own segment, and only
    the segment lengths at partition boundaries are summed. The result is sorted by key and rank, within and
    across partitions. Keys must not be null, and ``order_by`` must break all ties. With no keys, the
    ranking is global.
    """
    return rank_in_blocks(rows, keys, order_by, 1).drop("part")


def top_k_per_key(
    rows: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per key with their ``list_rank``.

    Spark also applies the window limit before the shuffle, so a hot key sends only ``k`` rows per task.
    """
    ranked = rows.withColumn(
        "list_rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col("list_rank") <= k).withColumn(
        "list_rank", F.col("list_rank").cast("bigint")
    )


def _salt_count(rows: DataFrame, size: str) -> Column:
    return F.least(
        F.ceil(F.col(size) / ROWS_PER_SALT),
        F.lit(_SALTS_PER_TASK * get_parallelism(rows.sparkSession)),
    )


def _hot_keys(key_stats: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    salt_count = _salt_count(key_stats, size)
    hot_keys = (
        key_stats.filter(salt_count > 1)
        .orderBy(F.desc(size), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(*keys, salt_count.alias("salts"))


def _salt_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    with_salt_counts = rows.join(F.broadcast(hot_keys), list(keys), "left").fillna(
        {"salts": 1}
    )
    return with_salt_counts.withColumn("salt", salt).drop("salts")


def with_salt(
    rows: DataFrame,
    key_stats: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    salt_by: str,
) -> DataFrame:
    """Add a ``salt`` column hashed from ``salt_by``, scaling the number of salts with each hot key's row count.

    ``key_stats`` has one row per key, and ``size`` names its row count column.
    """
    return _salt_hot_keys(
        rows,
        _hot_keys(key_stats, keys, size),
        keys,
        F.pmod(F.xxhash64(salt_by), "salts"),
    )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
) -> DataFrame:
    """Join rows to a stored lookup table, broadcasting it if it is small and salting hot keys otherwise."""
    if is_broadcastable(lookup, _LOOKUP_SHARE):
        return rows.join(F.broadcast(lookup), list(keys), how)
    hot_keys = materialize(_hot_keys(rows.groupBy(*keys).count(), keys, "count"))
    salted_lookup = _salt_hot_keys(
        lookup, hot_keys, keys, F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    )
    salted_rows = _salt_hot_keys(
        rows, hot_keys, keys, F.pmod(F.xxhash64(*salt_by), "salts")
    )
    return salted_rows.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def join_salted(
    rows: DataFrame,
    key_stats: DataFrame,
    keys: Sequence[str],
    *,
    size: str,
    salt_by: str,
) -> DataFrame:
    """Left-join rows to ``key_stats`` (see :func:`with_salt`), salting hot keys to spread them across tasks."""
    salted_rows = with_salt(rows, key_stats, keys, size=size, salt_by=salt_by)
    salted_stats = key_stats.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), _salt_count(rows, size) - 1))
    )
    return salted_rows.join(salted_stats, [*keys, "salt"], "left").drop("salt")
