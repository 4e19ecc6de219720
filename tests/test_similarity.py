"""Compare similarity search results with a brute-force baseline."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from contentrec.queries import related, related_sql
from tests.support import get_data_dir, rows, run_sql

SMALL_BLOCKS = 300


@pytest.fixture(scope="module")
def sparse():
    """Generate unit vectors, a third of them near-duplicates, across one long and many short posting lists.

    Return the cosine similarities of vectors that share a posting list, and the vectors as a table.
    """
    rng = np.random.default_rng(0)
    matrix = rng.random((1500, 900)) * (rng.random((1500, 900)) < 4 / np.arange(5, 905))
    matrix[np.arange(1500), rng.integers(0, 900, 1500)] = 1
    matrix[::3] = matrix[::3] * rng.random((500, 1)) * 1.5 + (np.arange(900) % 40 == 39)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    hashes = rng.integers(-(2**63), 2**63, 900)
    term = hashes[rng.integers(0, 60, 1500) * (rng.random(1500) < 0.3)]
    vectors = {
        "term": term,
        "terms": [hashes[row > 0] for row in matrix],
        "weights": [row[row > 0] for row in matrix],
    }
    return matrix @ matrix.T * (term[:, None] == term), pa.table(vectors)


def with_threshold(vectors, threshold):
    return vectors.append_column("bar", [np.full(len(vectors), threshold)])


def concat_chunks(chunks):
    return [np.concatenate(column) for column in zip(*chunks)]


def assert_approximate_neighbors(df, exact_sql, data_dir):
    """Assert that neighbor counts and cosines match the exact results, with high recall on similar pairs."""
    approx = {
        (doc_id, other_id): cosine
        for doc_id, other_id, cosine in rows(df, "doc_id", "other_id", "cosine")
    }
    exact = {
        (row["doc_id"], row["other_id"]): row["cosine"]
        for row in run_sql(exact_sql, data_dir).to_pylist()
    }
    assert Counter(doc_id for doc_id, _ in approx) == Counter(
        doc_id for doc_id, _ in exact
    )
    assert all(
        abs(approx[pair] - exact[pair]) < 1e-9 for pair in approx.keys() & exact.keys()
    )
    missed = [
        cosine for pair, cosine in exact.items() if cosine >= 0.3 and pair not in approx
    ]
    assert (
        len(missed) <= 0.01 * sum(cosine >= 0.3 for cosine in exact.values())
        and max(missed, default=0) <= 0.8
    )
    assert sum(approx.values()) >= 0.85 * sum(exact.values())


def test_approximate_related_lists_are_full_length_and_close_to_brute_force(
    spark, folders
):
    for data_dir in (get_data_dir("sf0.01"), folders["awkward"]):
        assert_approximate_neighbors(
            related.related_lists_approx(spark, data_dir),
            related_sql.EXACT_RELATED_LISTS,
            data_dir,
        )


@pytest.fixture(scope="module")
def dense(spark):
    """Return clustered vectors, a third of them identical, and their exact cosine similarities."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(30, 12))[rng.integers(0, 30, 1200)] + 0.7 * rng.normal(
        size=(1200, 12)
    )
    matrix[::3] = matrix[0]
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T - 3 * np.eye(len(normalized))
    edge_cases = [(5000, None), (5001, [0.0] * 12), (5002, [1.0])]
    return (
        spark.createDataFrame(
            [*enumerate(matrix.tolist()), *edge_cases],
            "key bigint, vector array<double>",
        ),
        cosines,
    )
