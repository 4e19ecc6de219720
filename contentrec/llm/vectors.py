"""Embedding validation and in-task matrix utilities."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from contentrec.batches import flatten_lists

_KMEANS_STEPS = 8


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null, empty or zero, or has a null or non-finite element."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return F.coalesce(
        is_finite & F.exists(vector, lambda value: value != 0), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a list column to a float64 matrix, zero-padding short vectors."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), width))
    matrix[np.arange(width) < lengths[:, None]] = values.to_numpy(zero_copy_only=False)
    return matrix


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Rows must be non-zero."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def score_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Score each point against each centre; a higher score means a smaller Euclidean distance."""
    return points @ centres.T - (centres**2).sum(axis=1) / 2


def kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit up to ``num_clusters`` centres, initialised from evenly spaced input rows."""
    num_clusters = min(num_clusters, len(points))
    centres = points[np.arange(num_clusters) * len(points) // num_clusters]
    for _ in range(_KMEANS_STEPS):
        batches = np.array_split(points, -(-len(points) // 4096))
        labels = np.concatenate(
            [score_centres(batch, centres).argmax(axis=1) for batch in batches]
        )
        sums = np.zeros_like(centres)
        cluster_sizes = np.bincount(labels, minlength=num_clusters)[:, None]
        np.add.at(sums, labels, points)
        centres = np.where(
            cluster_sizes > 0, sums / np.maximum(cluster_sizes, 1), centres
        ).astype(points.dtype)
    return centres
