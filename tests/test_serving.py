"""Tests for the tables published alongside the serving index and the checks that block publishing."""

import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from contentrec.functions.text import document_text
from contentrec.functions.times import DAY
from contentrec.operators.documents import recent_documents
from contentrec.plans import corpus, serving
from contentrec.queries import serving_sql
from contentrec.queries.snapshot import AS_OF, Snapshot
from contentrec.sources.versions import require_latest_version
from tests.support import assert_matches_sql, rows


def load_annotator():
    """Return a stub for a pretrained model."""
    return lambda texts: [{"lines": text.count("\n") + 1} for text in texts]


@pytest.fixture(scope="module")
def data(spark, folders):
    return Snapshot(spark, folders["awkward"])


@pytest.fixture(scope="module")
def full_build(data):
    store, config = data.paths("doc_store", "config_lines")
    serving_path = data.output("serving")
    annotations_path = data.output("annotations")
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    corpus.annotate_documents(
        data.spark,
        store,
        annotations_path,
        f"{__name__}:load_annotator",
        "struct<lines: int>",
    )
    serving.build_serving_tables(
        data.spark, store, config, serving_path, AS_OF, side_results=[annotations_path]
    )
    return serving_path


@pytest.mark.parametrize(
    "name, key",
    {
        "index": ["index_key", "list_rank"],
        "detail": ["doc_id"],
        "info": ["doc_id"],
        "inverted": ["term"],
    }.items(),
)
def test_serving_tables_are_globally_sorted_by_key(data, full_build, name, key):
    parts = sorted(
        Path(
            require_latest_version(data.spark, full_build)
            .path(name)
            .removeprefix("file:")
        ).glob("part-*")
    )
    keys = [
        tuple(row.values())
        for part in parts
        for row in pq.read_table(part, columns=key).to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_full_build_publishes_consistent_tables(data, full_build):
    version = require_latest_version(data.spark, full_build)
    assert rows(version.read("detail"), "doc_id") == rows(
        version.read("info").dropna(subset="l2_norm"), "doc_id"
    )
    assert_matches_sql(
        version.read("statistics"), serving_sql.INDEX_STATISTICS, data.folder
    )


def test_info_table_includes_upstream_annotations(data, full_build):
    texts = rows(data.documents().select("doc_id", document_text()))
    published = rows(
        require_latest_version(data.spark, full_build).read("info"),
        "doc_id",
        "annotation.lines",
    )
    assert published and set(published) <= {
        (doc_id, text.count("\n") + 1) for doc_id, text in texts
    }


def test_build_with_too_few_documents_keeps_previous_version(data, full_build):
    previous_dir = require_latest_version(data.spark, full_build).folder
    inputs = data.paths("doc_store", "config_lines")
    with pytest.raises(serving.TooFewDocuments):
        serving.build_serving_tables(
            data.spark, *inputs, full_build, AS_OF, min_documents=1000
        )
    assert require_latest_version(data.spark, full_build).folder == previous_dir


def test_refresh_of_unchanged_store_matches_full_build(data, full_build, tmp_path):
    store, config = data.paths("doc_store", "config_lines")
    refreshed = serving.refresh_serving_tables(
        data.spark, store, full_build, config, str(tmp_path), AS_OF
    )
    full = require_latest_version(data.spark, full_build)
    recent_df = recent_documents(data.documents(), AS_OF, DAY)
    assert rows(refreshed.read("index").drop("is_fresh")) == rows(full.read("index"))
    for name in ("detail", "info"):
        assert (
            rows(refreshed.read(name))
            == rows(full.read(name).join(recent_df, "doc_id", "left_semi"))
            != []
        )
