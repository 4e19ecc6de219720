"""Parquet readers, and helpers that broadcast or repartition based on input file size."""

import math
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentrec.sources import files

MAX_BROADCAST_FILE_BYTES = 16 * 2**20

_MAX_BROADCAST_FILES = 500
_BYTES_PER_TASK = 128 * 2**20


def read_table(
    spark: SparkSession, location: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def read_input(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read an upstream Parquet table with an explicit schema, from ``name=value`` partitions or any subdirectories."""
    return spark.read.schema(schema).parquet(
        location, recursiveFileLookup=not files.is_partitioned(spark, location)
    )


def date_from_file_path() -> Column:
    """Extract the date from the innermost ``yyyy-MM-dd`` or ``dt=yyyy-MM-dd`` directory in a row's input file path."""
    return F.regexp_extract(
        "_metadata.file_path", r".*/(?:dt=)?(\d{4}-\d\d-\d\d)/", 1
    ).try_cast("date")


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from query plans."""
    return spark.createDataFrame([], schema).limit(0)


def _get_input_bytes(rows: DataFrame, max_files: int) -> float:
    """Return the total size of the input files, or infinity if there are none or more than ``max_files``."""
    # Keep the file list in the JVM, since a large table can have millions of files.
    paths = rows._jdf.inputFiles()
    if not 0 < len(paths) <= max_files:
        return math.inf
    return sum(files.size(rows.sparkSession, unquote(path)) for path in paths)


def fits_broadcast(size: float) -> bool:
    """Return whether an on-disk size in bytes is within the broadcast threshold."""
    return size <= MAX_BROADCAST_FILE_BYTES


def is_broadcastable(lookup_df: DataFrame, share: float = 1.0) -> bool:
    """Return whether a lookup table's input files fit within the fraction ``share`` of the broadcast threshold."""
    return fits_broadcast(_get_input_bytes(lookup_df, _MAX_BROADCAST_FILES) / share)


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small enough.

    Otherwise the join shuffles, and adaptive query execution splits any skewed partitions.
    """
    return F.broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a newly read DataFrame if it has too few input files to use every core.

    Use before expensive parsing or tokenising. Large inputs are returned unchanged.
    Partitioning by a unique key avoids a shuffle when later grouping by that key.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores, *unique_key)
        if _get_input_bytes(rows, num_cores - 1) < num_cores * _BYTES_PER_TASK
        else rows
    )
