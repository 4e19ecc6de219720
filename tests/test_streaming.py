"""Streams must be idempotent on batch replay and independent of file, micro-batch and run boundaries."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from contentrec.queries.snapshot import Snapshot
from contentrec.sources import schemas
from contentrec.sources.feeds import CRAWL_FEED
from contentrec.sources.keyed import get_document_store, url_ledger
from contentrec.sources.versions import iter_published_versions, read_versions
from contentrec.streaming import crawl_check, documents, impressions, tagging
from tests.support import make_timestamp, make_crawl_record, rows, table


def backdate_files(directory: Path, days: int) -> None:
    for file in directory.iterdir():
        os.utime(file, (time.time(), time.time() - timedelta(days).total_seconds()))


@pytest.fixture
def land(spark, tmp_path):
    """Write each file to its own subdirectory, dated 30 days before the previous one to simulate a backfill."""
    delivery_ids = count()

    def write(name: str, schema: str, *records: dict) -> str:
        delivery_dir = (
            tmp_path / name / f"delivery-{(delivery_id := next(delivery_ids))}"
        )
        table(spark, schema, *records).coalesce(1).write.parquet(str(delivery_dir))
        backdate_files(delivery_dir, 30 * delivery_id)
        return str(tmp_path / name)

    return write


@pytest.fixture
def stopped_and_resumed(monkeypatch):
    """Fail a job after it writes a batch but before it commits the checkpoint, then restart it."""

    def run(sink_cls: type, job):
        original_call = sink_cls.__call__

        def write_then_fail(*args):
            original_call(*args)
            raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(sink_cls, "__call__", write_then_fail)
            job()
        job()

    return run


@pytest.fixture
def resources(spark, folders):
    return Snapshot(spark, folders["awkward"]).paths("config_lines", "model_weights")


@pytest.mark.parametrize("names", ["abc", "bca", "cab"])
def test_reads_all_records_from_mixed_format_input(spark, tmp_path, resources, names):
    text_path, sequence_path, parquet_path = (
        tmp_path / "feed" / name for name in names
    )
    records = [
        make_crawl_record(i, f"url{i}", make_timestamp(29), "Alpha") for i in range(9)
    ]
    pairs = [(record["url"], record["payload"]) for record in records]
    table(spark, schemas.CRAWL_RECORDS, *records[:3]).write.parquet(str(parquet_path))
    spark.sparkContext.parallelize(pairs[3:6], 1).saveAsSequenceFile(str(sequence_path))
    text_path.write_text("".join(f"{url}\t{payload}\n" for url, payload in pairs[6:]))
    (tmp_path / "feed" / "0-empty").touch()
    tagging.tag_new_files(
        spark, "crawl", f"{tmp_path}/feed", *resources, f"{tmp_path}/out"
    )
    stream_df = tagging.read_tagged(spark, "crawl", f"{tmp_path}/out")
    batch_df = CRAWL_FEED.read(spark, f"{tmp_path}/feed")
    assert (
        rows(stream_df, "url") == rows(batch_df, "url") == [(url,) for url, _ in pairs]
    )


def test_late_and_replayed_versions_do_not_overwrite_documents(
    spark, tmp_path, land, resources, stopped_and_resumed
):
    store = get_document_store(spark, str(tmp_path / "store"))
    ledger = url_ledger(spark, str(tmp_path / "ledger"))

    def run_job():
        paths = (
            str(tmp_path / "crawl"),
            store.location,
            ledger.location,
            *resources,
            str(tmp_path / "out"),
        )
        documents.stream_documents(spark, *paths)

    land(
        "crawl",
        schemas.CRAWL_RECORDS,
        make_crawl_record(5, "a", make_timestamp(29), "winner"),
        make_crawl_record(6, "b", make_timestamp(29), ""),
    )
    stopped_and_resumed(documents.DocumentSink, run_job)
    tied_record = make_crawl_record(4, "a", make_timestamp(29), "smaller id") | {
        "arrived_at": make_timestamp(30)
    }
    land(
        "crawl",
        schemas.CRAWL_RECORDS,
        tied_record,
        make_crawl_record(7, "b", make_timestamp(30), "second"),
    )
    run_job()
    stored = rows(store.read(), "doc_id", "url", "title")
    assert [(doc_id[:6], title) for doc_id, _, title in stored] == [
        ("240129", "winner"),
        ("240130", "second"),
    ]
    assert rows(ledger.read(), "doc_id", "url") == [row[:2] for row in stored]
    quarantine = read_versions(
        list(iter_published_versions(spark, str(tmp_path / "out/batches"))),
        "quarantine",
    )
    assert rows(quarantine, "record_id", "reject_reason") == [(6, "empty_input")]


def test_hourly_counts_are_idempotent_and_include_late_rows(
    spark, tmp_path, land, stopped_and_resumed
):
    request = {"url": "http://A:80/x", "submitted_at": make_timestamp(29, 5, 10)}
    requests_path = land("requests", schemas.CRAWL_REQUESTS, request, request)
    crawl_path = land(
        "crawl",
        schemas.CRAWL_RECORDS,
        make_crawl_record(1, "no-host", make_timestamp(30), "t"),
    )

    def run_job():
        crawl_check.check_crawl_hourly(
            spark, requests_path, crawl_path, str(tmp_path / "out")
        )

    stopped_and_resumed(crawl_check.CountingSink, run_job)
    land("requests", schemas.CRAWL_REQUESTS, request)
    run_job()
    counts = crawl_check.get_hourly_counts_table(spark, str(tmp_path / "out")).read()
    assert rows(counts) == [
        (make_timestamp(29, 5), "A:80", 3, 0),
        (make_timestamp(30), "", 0, 1),
    ]


def test_stream_with_trigger_interval_keeps_running(spark, tmp_path, land):
    request = {"url": "http://a/x", "submitted_at": make_timestamp(29)}
    paths = (
        land("requests", schemas.CRAWL_REQUESTS),
        land("crawl", schemas.CRAWL_RECORDS),
        str(tmp_path / "out"),
    )
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            crawl_check.check_crawl_hourly,
            spark,
            *paths,
            every=timedelta(milliseconds=200),
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        for query in spark.streams.active:
            for _ in range(2):
                land("requests", schemas.CRAWL_REQUESTS, request)
                # The first call may return based on a file listing that started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
            query.stop()
        future.result()
    assert rows(crawl_check.get_hourly_counts_table(spark, paths[2]).read()) == [
        (make_timestamp(29), "a", 2, 0)
    ]


def test_day_is_written_after_both_logs_advance_past_it(spark, tmp_path, land, caplog):
    def make_event(day: int, item_id: int | None, **fields) -> dict:
        return {
            "user_id": 0,
            "request_id": "r",
            "item_id": item_id,
            "dt": date(2024, 1, day),
            "ts": make_timestamp(day),
        } | fields

    def run_batch(
        dumps: list[dict], sessions: list[dict], close_day: date | None = None
    ) -> list[tuple]:
        paths = land("dumps", schemas.FEATURE_DUMPS, *dumps), land(
            "sessions", schemas.SESSION_LOGS, *sessions
        )
        impressions.stream_label_impressions(
            spark, *paths, str(tmp_path / "out"), close_day
        )
        samples = impressions.read_streamed_samples(spark, str(tmp_path / "out"))
        return [
            (day.day, *rest)
            for day, *rest in rows(samples, "dt", "item_id", "dump_id", "label")
        ]

    assert (
        run_batch(
            [make_event(24, 1, dump_id=1), make_event(24, None, dump_id=2)],
            [make_event(26, 1), make_event(26, None)],
        )
        == []
    )
    # The session log is ahead: a click and the next day's events arrive before the day's latest feature dump.
    assert (
        run_batch(
            [make_event(25, 2, dump_id=3)],
            [make_event(26, 1, clicked=True), make_event(27, 2), make_event(28, 2)],
        )
        == []
    )
    assert run_batch(
        [make_event(26, 1, dump_id=4), make_event(27, 9, dump_id=5)],
        [make_event(28, 9)],
    ) == [(26, 1, 4, 1)]
    assert "had closed" not in caplog.text
    assert run_batch([], [make_event(24, 1)], date(2024, 1, 28)) == [
        (26, 1, 4, 1),
        (27, 2, 3, 0),
        (28, 9, 5, 0),
    ]
    assert "had closed" in caplog.text
