"""Shuffling a corpus into shards by a two-pass external shuffle, with DataFrame functions only.

The first pass scatters the records by a seeded hash into buckets that fit in memory. The second runs a
Fisher-Yates shuffle in each bucket. Laid end to end the buckets are a uniformly random order of the whole
corpus, which is cut into shards of equal length. The records cross the network once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contentrec.functions.lists import let
from contentrec.llm.arrays import powers_of_two
from contentrec.llm.rows import assign_row_ids, unpacked

BUCKET_BYTES = 4 * 2**20

_MIN_BUCKETS = 64
_BUCKETS_PER_RUN = 4096
_ROW_OVERHEAD_BYTES = 128


def fisher_yates(items: Column, draws: Column) -> Column:
    """The items after swapping, from the last place down, each place ``i`` with place ``draws[i] <= i``.

    Arrays cannot be changed in place, so the swaps are traced instead (after Shun and others, 2015). Place
    ``i`` receives what the preceding swap with the same draw left there. That is what the swap's own place
    held, which in turn came from the preceding swap that drew that place, and so on up to an untouched place.
    """

    def trace(drawn: Column) -> Column:
        size = F.size(drawn).cast("bigint")
        swaps = F.sort_array(
            F.transform(drawn, lambda draw, place: draw * size + place)
        )
        return let(
            swaps,
            lambda known: let(
                F.reverse(powers_of_two(size)),
                lambda steps: follow(drawn, known, steps),
            ),
        )

    def follow(drawn: Column, swaps: Column, steps: Column) -> Column:
        size = F.size(drawn).cast("bigint")

        def preceding_swap(draw: Column, place: Column) -> Column:
            def advance(at: Column, step: Column) -> Column:
                return F.when(
                    F.get(swaps, at + step - 1) <= draw * size + place, at + step
                ).otherwise(at)

            found = F.get(swaps, F.aggregate(steps, F.lit(0), advance)) - draw * size
            return let(found, lambda other: F.when(other < size, other.cast("int")))

        def arrange(origins: Column) -> Column:
            return F.transform(
                drawn,
                lambda draw, place: items[
                    F.coalesce(F.get(origins, preceding_swap(draw, place)), draw)
                ],
            )

        suppliers = F.transform(
            drawn, lambda _, place: F.coalesce(preceding_swap(place, place), place)
        )
        return let(
            F.aggregate(
                steps,
                suppliers,
                lambda hops, _: F.transform(hops, lambda hop: hops[hop]),
            ),
            arrange,
        )

    return let(draws, trace)


def _compute_bucket_offsets(scattered: DataFrame) -> DataFrame:
    """``(bucket, start)``: how many records lie in earlier buckets, added up in two levels."""
    sizes = (
        scattered.groupBy("bucket")
        .count()
        .withColumn("run", F.floor(F.col("bucket") / _BUCKETS_PER_RUN))
    )
    runs = sizes.groupBy("run").agg(F.sum("count").alias("total"))
    runs = runs.select(
        "run",
        (F.sum("total").over(Window.orderBy("run")) - F.col("total")).alias("before"),
    )
    within = F.sum("count").over(Window.partitionBy("run").orderBy("bucket")) - F.col(
        "count"
    )
    return sizes.join(runs, "run").select(
        "bucket", (F.col("before") + within).alias("start")
    )


def _compare_row_ids(one: Column, other: Column) -> Column:
    return (one["row_id"] > other["row_id"]).cast("int") - (
        one["row_id"] < other["row_id"]
    ).cast("int")


def shuffle_into_shards(
    documents: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """The documents with their ``shard`` and their ``slot`` in it, both from 0 and without gaps.

    The shards' row counts are at most one apart. The same rows and arguments give the same result, however
    the input is partitioned. Every row is placed, whether its text or id is null, empty or repeated, and
    copies are scattered like any other rows. A very long text only makes its own bucket larger. Other columns
    stay, except that any named ``shard`` or ``slot`` is replaced, and an empty table gives an empty one.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records = assign_row_ids(documents, "doc_id")
    total, text_bytes = documents.agg(
        F.count("*"), F.sum(F.octet_length("text"))
    ).first()
    buckets = max(
        _MIN_BUCKETS,
        math.ceil(((text_bytes or 0) + total * _ROW_OVERHEAD_BYTES) / bucket_bytes),
    )
    scattered = records.withColumn(
        "bucket", F.pmod(F.xxhash64(F.lit(seed), "row_id"), F.lit(buckets))
    )

    held = F.array_sort(F.collect_list(F.struct("row_id", "row")), _compare_row_ids)[
        "row"
    ]
    filled = scattered.repartition("bucket").groupBy("bucket").agg(held.alias("rows"))
    draws = F.transform(
        "rows",
        lambda _, place: F.pmod(F.xxhash64(F.lit(seed), "bucket", place), place + 1),
    )
    shuffled = filled.join(_compute_bucket_offsets(scattered), "bucket", "left").select(
        "start",
        F.posexplode_outer(fisher_yates(F.col("rows"), draws.cast("array<int>"))).alias(
            "place", "row"
        ),
    )
    position = F.col("start") + F.col("place")
    shard = F.call_function("div", position * shards, F.lit(max(total, 1)))
    shard_start = F.call_function("div", shard * total + shards - 1, F.lit(shards))
    return unpacked(shuffled, shard=shard.cast("int"), slot=position - shard_start)


def write_shards(
    documents: DataFrame,
    location: str,
    shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write :func:`shuffle_into_shards` to a new location, one folder per shard, and return what was written.

    Each file holds whole buckets in slot order. An existing location is an error.
    """
    placed = shuffle_into_shards(documents, shards, seed, bucket_bytes)
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )
    return documents.sparkSession.read.schema(placed.schema).parquet(location)
