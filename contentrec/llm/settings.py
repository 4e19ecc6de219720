"""Helpers for limiting the memory that text processing steps use outside the executor heap."""

import pyarrow as pa
from pyspark.sql import SparkSession

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prefer_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 8 MB, unless the session already sets a limit.

    Several copies of each batch exist outside the executor heap, where Spark does not account for them.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the operating system. Call from within a task.

    Spark reuses Python workers, and both of a worker's allocators retain freed memory. Without this, a worker
    would hold the peak allocations of earlier steps in addition to those of later steps.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
