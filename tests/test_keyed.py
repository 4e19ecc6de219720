"""Tests for bucketed tables and the document lookup jobs that read them."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from contentrec.plans import lookup
from contentrec.sources import schemas
from contentrec.sources.keyed import KeyedTable, get_document_store, url_ledger
from tests.support import make_timestamp, make_crawl_record, rows, table

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.fixture
def keyed(spark, tmp_path):
    """Create a table with keys 000 to 399, all with value 0, at a path containing special characters."""
    seed_df = (
        spark.range(400)
        .select(F.format_string("%03d", "id"), F.lit(0))
        .toDF("key", "value")
    )
    seed_df.write.parquet(f"{tmp_path}/plain")
    return KeyedTable(
        spark, f"{tmp_path}/it's, 100% keyed", KEY_VALUE_SCHEMA, ("key",), 8
    ).start_from(f"{tmp_path}/plain")


def get_bucket_files(df):
    return {path for path in df.inputFiles() if "bucket=" in path}


def test_upsert_keeps_latest_row_per_key_with_snapshot_isolation(
    spark, tmp_path, keyed
):
    snapshot_df = keyed.read()
    expected = dict(rows(keyed.read()))
    for step, keys in enumerate([["a", "007"], ["a", "b"], [], list(expected)[::2]], 1):
        keyed.upsert(
            spark.createDataFrame([(key, step) for key in keys], KEY_VALUE_SCHEMA)
        )
        expected |= dict.fromkeys(keys, step)
        assert rows(keyed.read()) == sorted(expected.items())
    assert (
        rows(snapshot_df) == rows(spark.read.parquet(f"{tmp_path}/plain"))
        and len(get_bucket_files(keyed.read())) <= 2 * 8
    )
    assert not [
        entry.name
        for entry in spark.catalog.listTables()
        if entry.name.startswith("contentrec")
    ]
    with pytest.raises(ValueError, match="plain table"):
        KeyedTable(spark, f"{tmp_path}/plain", KEY_VALUE_SCHEMA, ("key",)).upsert(
            snapshot_df
        )


def test_small_batch_reads_and_rewrites_only_its_bucket(spark, keyed):
    batch_df = spark.createDataFrame([("123", 5)], KEY_VALUE_SCHEMA)
    files_before = get_bucket_files(keyed.read())
    matched_df = keyed.rows_for(batch_df)
    assert (
        rows(matched_df) == [("123", 0)]
        and len(get_bucket_files(matched_df)) == 1
        and len(files_before) == 8
    )
    keyed.upsert(batch_df)
    assert files_before - get_bucket_files(keyed.read()) == get_bucket_files(
        matched_df
    ) and rows(keyed.rows_for(batch_df)) == [("123", 5)]


def test_interrupted_upsert_leaves_table_unchanged(spark, keyed, monkeypatch):
    batch_df = spark.createDataFrame([("123", 5), ("new", 5)], KEY_VALUE_SCHEMA)
    rows_before = rows(keyed.read())
    original_write = KeyedTable._write
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            KeyedTable, "_write", lambda *args: original_write(*args) and 1 / 0
        )
        keyed.upsert(batch_df)
    assert (
        list(Path(keyed.location).glob("v00000002/rows/*/*.parquet"))
        and rows(keyed.read()) == rows_before
    )
    keyed.upsert(batch_df)
    assert rows(keyed.rows_for(batch_df)) == rows(batch_df)


def test_rebucketing_preserves_rows_and_metadata(spark, keyed):
    batch_df = keyed.upsert(
        spark.createDataFrame([("123", 5)], KEY_VALUE_SCHEMA), batch_id=7
    )
    rows_before = rows(keyed.read())
    keyed.rebucket(13)
    assert (
        rows(keyed.read()) == rows_before and len(get_bucket_files(keyed.read())) == 13
    )
    assert (
        rows(keyed.rows_for(batch_df)) == rows(batch_df)
        and keyed.notes()["batch_id"] == 7
    )


def test_bucket_count_grows_when_buckets_exceed_target_size(spark, keyed, monkeypatch):
    monkeypatch.setattr("contentrec.sources.keyed.BUCKET_BYTES", 20_000)
    keyed.upsert(
        spark.range(30_000).select(F.md5(F.col("id").cast("string")).alias("key"))
    )
    assert len(keyed.notes()["homes"]) > 4 * 8 and keyed.read().count() == 30_400


def test_lookups_see_only_earlier_days_even_after_interruption(
    spark, tmp_path, monkeypatch
):
    requests = [
        {"url": url, "submitted_at": make_timestamp(day)}
        for day in (28, 29, 29)
        for url in ("a", "")
    ]
    table(spark, schemas.CRAWL_REQUESTS, *requests).write.parquet(
        f"{tmp_path}/requests"
    )
    records = make_crawl_record(1, "a", make_timestamp(28), "first"), make_crawl_record(
        2, "a", make_timestamp(29), "second"
    )
    table(spark, schemas.CRAWL_RECORDS, *records).write.parquet(f"{tmp_path}/crawl")
    paths = [
        f"{tmp_path}/{name}" for name in ("requests", "crawl", "store", "ledger", "out")
    ]
    original_merge = lookup._merge
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(lookup, "_merge", lambda *args: original_merge(*args) or 1 / 0)
        lookup.look_up_daily(spark, *paths)
    results = rows(
        lookup.look_up_daily(spark, *paths).select(
            F.day("request_day"), "url", "status", "title"
        )
    )
    expected_unknown = [
        (28, "", "unknown", None),
        (28, "a", "unknown", None),
        (29, "", "unknown", None),
    ]
    assert results == [*expected_unknown, (29, "a", "found", "first")]

    store = get_document_store(spark, paths[2])
    ledger = url_ledger(spark, paths[3])
    [(doc_id,)] = rows(ledger.read(), "doc_id")
    batch_df = table(
        spark,
        "url string, doc_id string",
        {"doc_id": doc_id},
        {"doc_id": "deleted"},
        {"url": "a"},
        {},
    )
    expected = [
        ("found", "second"),
        ("found", "second"),
        ("gone", None),
        ("unknown", None),
    ]
    assert (
        rows(lookup.resolve_lookups(batch_df, store, ledger), "status", "title")
        == expected
    )
