"""Distributed summation of fixed-size per-task vectors, such as gradients."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_STRIPE_SIZE = 2**16
STRIPE_SCHEMA = "start bigint, kind string, numbers binary"


def _encode_stripe(start: int, values: np.ndarray) -> pa.RecordBatch:
    dtype = (
        np.dtype(np.float32)
        if values.dtype.kind == "f"
        else np.min_scalar_type(values.max())
    )
    return pa.record_batch(
        {
            "start": [start],
            "kind": [dtype.str],
            "numbers": [values.astype(dtype).tobytes()],
        }
    )


def sum_stripes(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    """Sum stripes (vector slices) element-wise, grouped by ``start`` offset."""
    sums = {}
    for batch in batches:
        for start, dtype, values in zip(
            batch["start"], batch["kind"], batch["numbers"]
        ):
            stripe = np.frombuffer(values.as_buffer(), dtype.as_py()).astype(np.float64)
            sums[start.as_py()] = sums.get(start.as_py(), 0) + stripe
    return sums


def compute_task_stripes(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> DataFrame:
    """Apply ``aggregate_fn`` to each non-empty partition and split its vector into ``(start, kind, numbers)`` stripes."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is not None:
            vector = aggregate_fn(chain([first_batch], batches))
            for start in range(0, size, _STRIPE_SIZE):
                yield _encode_stripe(start, vector[start : start + _STRIPE_SIZE])

    return rows.mapInArrow(aggregate_partition, STRIPE_SCHEMA)


def _aggregate_stripes(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
) -> DataFrame:
    def reduce_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for start, values in sum_stripes(batches).items():
            yield _encode_stripe(start, values)

    return (
        compute_task_stripes(rows, aggregate_fn, size)
        .repartition("start")
        .mapInArrow(reduce_stripes, STRIPE_SCHEMA)
    )


def sum_over_tasks(
    rows: DataFrame,
    aggregate_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    size: int,
    dtype: type = np.float64,
) -> np.ndarray:
    """Sum the vectors that ``aggregate_fn`` returns for each partition. Integer values must be non-negative.

    The vectors are split into stripes and summed on the executors, so only the total is collected to the driver.
    """
    total = np.zeros(size, dtype)
    for batch in (
        _aggregate_stripes(rows, aggregate_fn, size)
        .toArrow()
        .to_batches(max_chunksize=1)
    ):
        for start, values in sum_stripes([batch]).items():
            total[start : start + _STRIPE_SIZE] = values
    return total
