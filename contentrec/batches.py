"""NumPy helpers for processing Arrow batches of list columns within a task."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike


def flatten_lists(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values of a list column and the length of each list, treating null as empty."""
    values = pc.list_flatten(list_array)
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy().astype(np.int64)
    return (
        values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    ), lengths


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list in the flattened values, followed by the total length."""
    return np.concatenate(([0], np.cumsum(lengths)))


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the parent list of each flattened value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list array from flattened values and list lengths. Inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def to_binary_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Like :func:`to_list_array`, but pack each list into one binary value that Spark treats as opaque bytes."""
    offsets = lengths_to_offsets(lengths) * (
        values.itemsize * math.prod(values.shape[1:])
    )
    buffers = [
        None,
        pa.array(offsets, pa.int32()).buffers()[1],
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def from_binary_array(
    blobs: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Invert :func:`to_binary_array` as a read-only view. Strings yield UTF-8 bytes; null is treated as empty."""
    array = blobs.cast(pa.large_binary()).fill_null(b"")
    array = array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    _, offsets_buffer, data = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    return (
        np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype),
        np.diff(offsets) // np.dtype(dtype).itemsize,
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_cost(costs: np.ndarray, budget: float) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of about ``budget`` each, to bound memory usage."""
    if len(costs):
        split_points = (
            np.flatnonzero(np.diff(np.cumsum(costs) // budget)) + 1
        ).tolist()
        yield from map(slice, [0, *split_points], [*split_points, len(costs)])


def sum_per_list(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the flattened values of each list. Values may be matrix rows; an empty list sums to zero."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    sums[lengths > 0] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][lengths > 0]
    )
    return sums


def top_k_per_group(
    groups: np.ndarray, scores: np.ndarray, tie_breaker: np.ndarray, k: int
) -> np.ndarray:
    """Return the top ``k`` indices per group, ordered by group, then by descending score rounded to six decimals."""
    order = np.lexsort((tie_breaker, -np.round(scores, 6), groups))
    sorted_groups = groups[order]
    return order[
        np.arange(len(order)) - np.searchsorted(sorted_groups, sorted_groups) < k
    ]


def label_connected_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component. Edges are undirected."""
    root = np.arange(num_nodes)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(root, root[root]):
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root
