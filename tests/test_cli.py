"""Tests for the CLI, including monitoring jobs invoked as a scheduler would run them."""

from datetime import date, timedelta

import pytest

from contentrec import cli
from contentrec.plans import ingest, monitoring
from contentrec.queries.snapshot import Snapshot
from contentrec.sources.versions import read_daily_partitions
from tests.support import make_timestamp, rows


@pytest.fixture
def data(spark, folders, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)
    return Snapshot(spark, folders["awkward"])


def test_options_are_parsed_by_parameter_type():
    command = "reprocess-store --store s --config c --models m --as-of 2024-01-31T05:30+05:30 --max-age 2d --handlers url"
    job, options = cli.parse_args(command.split())
    assert job is ingest.reprocess_store
    assert (options["as_of"], options["max_age"], options["handlers"]) == (
        make_timestamp(31),
        timedelta(days=2),
        ["url"],
    )


def test_daily_report_overwrites_only_its_partition(data, tmp_path, capsys):
    requests_path, crawl_path = data.paths("crawl_requests", "crawl_records")
    args = [
        "report-crawl",
        "--requests",
        requests_path,
        "--crawl",
        crawl_path,
        "--output",
        str(tmp_path),
    ]
    assert cli.main(args) == 0
    full_report = rows(
        read_daily_partitions(
            data.spark, str(tmp_path), "report", day_column="report_day"
        )
    )
    assert cli.main([*args, "--day", "2024-01-29"]) == 0
    assert "v00000002" in capsys.readouterr().out
    assert (
        rows(
            read_daily_partitions(
                data.spark, str(tmp_path), "report", day_column="report_day"
            )
        )
        == full_report
    )
    assert {row[0] for row in full_report} == {
        date(2024, 1, day) for day in (28, 29, 30)
    }


def test_strict_monitors_exit_nonzero_on_alert(data, capsys):
    volume_args = [
        "monitor-training-volume",
        "--samples",
        data.path("sample_lines"),
        "--day",
        "2024-01-26",
    ]
    assert (cli.main(volume_args), cli.main([*volume_args, "--strict"])) == (0, 1)
    assert "too little training data" in capsys.readouterr().err

    paths = data.paths(
        "doc_store", "crawl_records", "partner_articles", "crawl_requests"
    )
    input_args = [
        f"--{name}={path}"
        for name, path in zip(("store", "crawl", "partner", "requests"), paths)
    ]
    assert (
        cli.main(
            ["monitor-freshness", *input_args, "--as-of", "2024-03-01", "--strict"]
        )
        == 1
    )


def test_repeated_growth_check_adds_no_log_entry(data, tmp_path):
    args = [
        "monitor-growth",
        "--store",
        data.path("doc_store"),
        "--log",
        str(tmp_path),
        "--strict",
        "--as-of",
    ]
    assert [
        cli.main([*args, as_of]) for as_of in ("2024-01-10", "2024-01-10", "2024-01-11")
    ] == [0, 0, 1]
    log_df = monitoring.monitor_growth(
        data.spark,
        data.path("doc_store"),
        str(tmp_path),
        make_timestamp(11),
        make_timestamp(10),
        timedelta(1),
    )
    assert rows(log_df, "checked_at", "alert") == [
        (make_timestamp(10), False),
        (make_timestamp(11), True),
    ]
