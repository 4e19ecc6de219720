"""Hash-partition texts into blocks that fit in task memory, independently of the input partitioning."""

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contentrec.llm.settings import release_freed_memory
from contentrec.operators.exchange import group_round_robin
from contentrec.sources.scratch import materialize_lookup

# Identical rows hash to the same block. Above this many duplicates, they are salted across blocks to avoid skew.
_MAX_DUPLICATES = 16


class Block(NamedTuple):
    """One of ``count`` blocks, with its rows sorted by ID, nulls last."""

    rows: pa.Table
    number: int
    count: int

    def unique(self, local_ids):
        """Convert zero-based block-local IDs to IDs that are unique across all blocks."""
        return local_ids * self.count + self.number


def _distribute_hot_rows(
    rows: DataFrame, hot_keys: DataFrame, num_blocks: int
) -> DataFrame:
    """Collapse each hot key's duplicates to at most one row per block, with that block's row count in ``copies``."""
    columns = rows.drop("copies").columns
    salt = F.col("turn")
    hot_rows = (
        rows.join(hot_keys, "content", "left_semi")
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )
    salted = hot_rows.withColumn(
        "turn",
        F.explode(F.sequence(F.lit(0), F.least("copies", F.lit(num_blocks)) - 1)),
    )
    updates = {
        "block": (F.col("block") + salt) % num_blocks,
        "copies": F.ceil((F.col("copies") - salt) / num_blocks),
    }
    return rows.join(hot_keys, "content", "left_anti").unionByName(
        salted.withColumns(updates).drop("turn")
    )


def _expand_and_sort_by_id(batches: Iterator[pa.RecordBatch]) -> pa.Table:
    """Sort rows by ID and repeat each ``copies`` times. The text data is held in memory at most twice."""
    table = pa.Table.from_batches(batches).combine_chunks()
    release_freed_memory()
    order = pc.sort_indices(
        table, [("doc_id", "ascending"), ("content", "ascending")]
    ).to_numpy()
    return table.take(order.repeat(table["copies"].to_numpy()[order]))


def map_blocks(
    rows: DataFrame,
    func: Callable[[Block], Iterator[pa.RecordBatch]],
    schema: str,
    max_rows: int,
    max_bytes: int,
) -> DataFrame:
    """Apply ``func`` to blocks of rows with ``doc_id`` and ``text``, sized to stay within both limits on average.

    Rows are partitioned by a hash of all columns, so a skewed source or a heavily duplicated text is spread evenly.
    Heavily repeated identical rows are spread by salting. The texts are shuffled once.
    """
    hashed = rows.withColumn("content", F.xxhash64(*rows.columns))
    key_stats = hashed.groupBy("content").agg(
        F.count("*").alias("rows"), F.sum(F.octet_length("text")).alias("bytes")
    )
    total_rows, total_bytes, max_copies = (
        key_stats.agg(F.sum("rows"), F.sum("bytes"), F.max("rows")).fillna(0).first()
    )
    num_blocks = max(
        1, math.ceil(total_rows / max_rows), math.ceil(total_bytes / max_bytes)
    )
    assigned = hashed.withColumns(
        {"block": F.pmod("content", F.lit(num_blocks)), "copies": F.lit(1)}
    )
    if max_copies > _MAX_DUPLICATES:
        hot_keys = materialize_lookup(
            key_stats.filter(F.col("rows") > _MAX_DUPLICATES).select("content")
        )
        assigned = _distribute_hot_rows(assigned, hot_keys, num_blocks)

    def process_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _expand_and_sort_by_id(batches)
        return func(Block(table, table["block"][0].as_py(), num_blocks))

    return group_round_robin(assigned, "block", num_blocks).applyInArrow(
        process_block, schema
    )
