"""TF-IDF weighting must keep shuffle volume low when the vocabulary is too large to broadcast."""

import pytest

from contentrec.operators.terms import TermIndex, with_tfidf
from tests.support import assert_same_table, get_shuffle_write_bytes


@pytest.mark.usefixtures("as_if_large")
def test_large_vocabulary_shuffles_only_rare_terms(spark):
    # Each synthetic document has 60 common terms, one term shared with one other document, and one unique term.
    common_terms = (
        "transform(sequence(1, 60), at -> concat('w', pmod(hash(id, at), 300)))"
    )
    columns = (
        "id AS doc_id",
        "concat('pair', id DIV 2, ' own', id) AS title",
        f"array_join({common_terms}, ' ') AS body",
    )
    index = TermIndex.build(
        spark.range(1000).selectExpr(*columns), [], max_broadcast_terms=400
    )
    results, shuffle_bytes = [], []
    for tfidf_df in (with_tfidf(index.counts, index.vocabulary), index.weighted()):
        bytes_before = get_shuffle_write_bytes(spark)
        results.append(tfidf_df.toArrow())
        shuffle_bytes.append(get_shuffle_write_bytes(spark) - bytes_before)
    assert_same_table(*results)
    assert shuffle_bytes[1] < shuffle_bytes[0] / 5
