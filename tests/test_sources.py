"""Tests for file formats and for output consistency across reruns and interrupted runs."""

import base64
from datetime import date

import pytest
from pyspark.sql import functions as F

from contentrec.operators.checks import OutcomeCounter, reject_counts
from contentrec.session import run_concurrently
from contentrec.sources import config, schemas, scratch
from contentrec.sources.feeds import CRAWL_FEED, decode_crawl, json_payload
from contentrec.sources.files import IncompleteInput, exists
from contentrec.sources.hourly import (
    mark_hour_complete,
    scan_hourly_partitions,
    write_hourly_partitions,
)
from contentrec.sources.lines import read_lines
from contentrec.sources.samples import read_samples
from contentrec.sources.scratch import (
    Workspace,
    materialize,
    one_batch,
    get_scratch_root,
)
from contentrec.sources.versions import (
    publish_table,
    require_latest_version,
    publishing,
    read_daily_partitions,
)
from tests.support import make_timestamp, payload, rows, table


def test_interrupted_run_keeps_previous_version(spark, tmp_path):
    location = str(tmp_path)
    with pytest.raises(IncompleteInput):
        require_latest_version(spark, location)
    publish_table(location, "numbers", spark.range(1))
    with pytest.raises(InterruptedError), publishing(spark, location) as version:
        version.write("numbers", spark.range(2))
        raise InterruptedError
    assert rows(require_latest_version(spark, location).read("numbers")) == [(0,)]
    publish_table(location, "numbers", spark.range(0))
    assert rows(require_latest_version(spark, location).read("numbers")) == []


def test_rerun_overwrites_only_its_own_date_partitions(spark, tmp_path):
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    runs = [
        ([day1, day2, day3], [(day1, 1), (day2, 1), (day3, 1)]),
        ([day2, day3], [(day2, 2)]),
    ]
    for days, records in runs:
        with publishing(spark, str(tmp_path)) as version:
            version.write(
                "daily",
                spark.createDataFrame(records, "dt date, run int"),
                partition_by=["dt"],
            )
            version.claim_days(days)
    assert rows(read_daily_partitions(spark, str(tmp_path), "daily")) == [
        (day1, 1),
        (day2, 2),
    ]
    with pytest.raises(IncompleteInput, match="2024-01-09"):
        read_daily_partitions(spark, str(tmp_path), "daily", [day1, date(2024, 1, 9)])


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with Workspace(spark) as workspace:
        scratch_df = workspace.table(spark.range(3))
        materialized_df, paths = materialize(scratch_df), scratch_df.inputFiles()
    with one_batch(spark):
        paths += run_concurrently(
            spark, lambda: materialize(materialized_df).inputFiles()
        )[0]
    assert materialized_df.count() == 3 and not any(
        exists(spark, path) for path in paths
    )


def test_intermediate_tables_are_written_under_scratch_root(spark):
    scratch_root = get_scratch_root(spark).removeprefix("file:")
    assert all(
        scratch_root in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_config_is_read_from_hand_edited_files(spark, tmp_path):
    content = "\N{BYTE ORDER MARK}X.example\tOld\t-\t1\r\n# note\r\n x.example \tNew\t-\t2\r\ny.test\tY\t-\ttwo\r\n"
    (tmp_path / "source_domain.conf").write_bytes(content.encode())
    lines = config.read_config(spark, str(tmp_path))
    assert rows(config.parse_rules(lines, "source_domain")) == [("x.example", "New", 2)]
    verdicts = [(1, "overridden"), (2, "skipped"), (3, "used"), (4, "skipped")]
    assert rows(config.audit_rules(lines), "line_no", "verdict") == verdicts


@pytest.mark.parametrize("file_format", ["text", "sequence"])
def test_crawl_is_read_from_key_value_files(spark, tmp_path, file_format):
    pairs = [
        ("http://a", "ignored\t" + payload(title="Té", paragraphs=["p", "q"])),
        ("http://b", "???"),
    ]
    if file_format == "text":
        (tmp_path / "crawl").write_text(
            "".join(f"{key}\t{value}\n" for key, value in pairs)
        )
    else:
        spark.sparkContext.parallelize(pairs, 1).saveAsSequenceFile(
            str(tmp_path / "crawl")
        )
    decoded = decode_crawl(CRAWL_FEED.read(spark, str(tmp_path / "crawl")))
    assert rows(decoded, "url", "title", "body", "reject_reason") == [
        ("http://a", "Té", "p\nq", None),
        ("http://b", None, None, "decode_failed"),
    ]


@pytest.fixture
def in_small_splits(spark):
    """Run a reader with a tiny split size to simulate files that span many partitions."""

    def read(reader):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
        try:
            return reader()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")

    return read


def test_line_numbers_are_stable_across_splits_without_materializing_text(
    spark, tmp_path, in_small_splits, monkeypatch
):
    (tmp_path / "lines").write_text("".join(f"{i}\n" for i in range(1, 1000)))
    written_cols = []
    original_write = scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, folder: written_cols.extend(df.columns)
        or original_write(df, folder),
    )
    lines = read_lines(spark, "text", [str(tmp_path)])
    assert (
        in_small_splits(lambda: lines.filter("line_no = raw_line").count()) == 999
        and "raw_line" not in written_cols
    )


@pytest.mark.parametrize(
    "inputs, max_pairs, is_read_again",
    [(60, 100, False), (60, 4, True), (0, 100, False)],
)
def test_rejected_rows_are_counted_during_write(
    spark, inputs, max_pairs, is_read_again
):
    arrived_at = F.timestamp_seconds(F.col("id") * 9999)
    reason = F.when(F.col("id") % 3 == 0, "decode_failed")
    articles = (
        spark.range(inputs)
        .select("id", arrived_at, reason)
        .toDF("source_id", "arrived_at", "reject_reason")
    )
    counter = OutcomeCounter(max_pairs)
    materialized_df = materialize(counter.watching(articles.distinct()))
    counts = counter.reject_counts(materialized_df)
    assert (
        rows(counts) == rows(reject_counts(articles))
        and counts.dtypes == reject_counts(articles).dtypes
    )
    assert bool(inputs and counts.inputFiles()) == is_read_again


def test_sample_ids_do_not_depend_on_line_order_or_file_layout(
    spark, tmp_path, in_small_splits
):
    lines = [f"r{i % 150}\t0\tx:1\n" for i in range(200)]
    parts = {
        "one/dt=2024-01-30/a": lines,
        "other/2024-01-30/b": lines[:70],
        "other/2024-01-30/a": lines[:69:-1],
    }
    for path, part in parts.items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("".join(part))
    samples = rows(read_samples(spark, str(tmp_path / "one")))
    assert (
        in_small_splits(lambda: rows(read_samples(spark, str(tmp_path / "other"))))
        == samples
    )
    assert len({sample_id for sample_id, *_ in samples}) == 200


def test_decoder_handles_malformed_payloads(spark):
    # Synthetic payloads: one with an out-of-range timestamp and one with incorrect field types.
    malformed = [
        payload(title="t", paragraphs=["p"], published=10**18),
        payload(title="t", paragraphs=7, published="x"),
    ]
    records = table(
        spark,
        schemas.CRAWL_RECORDS,
        *({"record_id": i, "payload": text} for i, text in enumerate(malformed)),
    )
    accepted, rejected = rows(
        decode_crawl(records), "record_id", "reject_reason", "published_at"
    )
    assert accepted == (0, None, None)
    assert rejected[1] is not None


def test_decode_crawl_supports_custom_payload_decoder(spark):
    content = base64.b64encode(b'HEAD{"title": "t", "paragraphs": ["p"]}').decode()
    records = table(spark, schemas.CRAWL_RECORDS, {"payload": content})
    assert rows(
        decode_crawl(records, lambda raw: json_payload(F.substr(raw, F.lit(5)))),
        "title",
    ) == [("t",)]


def test_hourly_scan_reads_only_complete_partitions_in_range(spark, tmp_path):
    timestamps = [
        make_timestamp(29, 0),
        make_timestamp(29, 0, 59),
        make_timestamp(29, 1),
        make_timestamp(29, 3),
    ]
    records = table(
        spark, schemas.CRAWL_RECORDS, *({"arrived_at": ts} for ts in timestamps)
    )
    write_hourly_partitions(records, str(tmp_path), "arrived_at")
    for hour in ("2024012900", "2024012903"):
        mark_hour_complete(spark, str(tmp_path), hour)
    args = (
        spark,
        str(tmp_path),
        schemas.CRAWL_RECORDS,
        make_timestamp(29, 0),
        make_timestamp(29, 3),
    )
    assert rows(scan_hourly_partitions(*args).summary(count=F.count("*"))) == [
        (make_timestamp(29, 0), "read", 2),
        (make_timestamp(29, 1), "incomplete", 0),
        (make_timestamp(29, 2), "missing", 0),
    ]
    with pytest.raises(
        IncompleteInput, match="2024012901 is incomplete, 2024012902 is missing"
    ):
        scan_hourly_partitions(*args, strict=True)
