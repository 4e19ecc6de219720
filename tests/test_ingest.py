"""Test that ingest jobs are idempotent and safe to interrupt at any point."""

import base64
from datetime import date

import pytest

from contentrec.functions.times import NO_LIMIT
from contentrec.plans import ingest
from contentrec.queries import ingest as ingest_queries
from contentrec.queries.snapshot import AS_OF, Snapshot
from contentrec.sources import schemas
from contentrec.sources.feeds import make_python_decoder
from contentrec.sources.files import IncompleteInput
from contentrec.sources.keyed import KeyedTable, get_document_store, url_ledger
from contentrec.sources.versions import require_latest_version
from tests.support import make_timestamp, make_crawl_record, payload, rows, table


class Site:
    """Test environment that writes crawl deliveries and ingests them into an initially empty store and URL ledger."""

    def __init__(self, spark, root, data_dir):
        self.spark, self.root = spark, root
        self.store = get_document_store(spark, f"{root}/store")
        self.ledger = url_ledger(spark, f"{root}/ledger")
        input_paths = Snapshot(spark, data_dir).paths("config_lines", "model_weights")
        self.locations = [
            self.store.location,
            self.ledger.location,
            *input_paths,
            f"{root}/output",
        ]

    def deliver(self, day: int, *records: dict) -> str:
        delivery_path = f"{self.root}/deliveries/2024-01-{day}"
        table(self.spark, schemas.CRAWL_RECORDS, *records).write.parquet(delivery_path)
        return delivery_path

    def ingest(self, day: int):
        return ingest.ingest_delivery(
            self.spark, date(2024, 1, day), f"{self.root}/deliveries", *self.locations
        )


@pytest.fixture
def site(spark, tmp_path, folders):
    return Site(spark, tmp_path, folders["awkward"])


def test_incomplete_delivery_is_rejected(site, tmp_path):
    (tmp_path / "deliveries/2024-01-28").mkdir(parents=True)
    with pytest.raises(IncompleteInput):
        site.ingest(28)
    with pytest.raises(IncompleteInput):
        ingest.ingest_crawl(
            site.spark, f"{tmp_path}/deliveries/2024-01-28", *site.locations
        )


def test_ingest_is_idempotent(site):
    malformed_record = make_crawl_record(3, "http://b", make_timestamp(28), "") | {
        "payload": "???"
    }
    crawl_path = site.deliver(
        28,
        make_crawl_record(1, "http://x.example/a", make_timestamp(28), "The Alpha"),
        malformed_record,
        malformed_record,
    )
    assert rows(
        ingest.ingest_crawl(site.spark, crawl_path, *site.locations), "outcome"
    ) == [("inserted",)]
    assert rows(site.store.read(), "source_name", "terms") == [("X", ["alpha", "text"])]
    assert rows(
        require_latest_version(site.spark, site.locations[-1]).read("reject_counts")
    ) == [("decode_failed", 1)]

    state_before = rows(site.store.read()), rows(site.ledger.read())
    assert ingest.ingest_crawl(site.spark, crawl_path, *site.locations).isEmpty()
    assert (rows(site.store.read()), rows(site.ledger.read())) == state_before


def test_ingest_resumes_after_interruptions_and_ignores_stale_versions(
    site, monkeypatch
):
    site.deliver(
        28,
        make_crawl_record(1, "http://a", make_timestamp(28, 5), "first"),
        make_crawl_record(2, "http://b", make_timestamp(28), "same"),
    )
    site.deliver(
        29,
        make_crawl_record(3, "http://a", make_timestamp(28, 4), "late"),
        make_crawl_record(4, "http://b", make_timestamp(29), "same"),
    )

    # The first attempt fails after writing the store, the second after writing the ledger.
    failure_points = [site.store, site.ledger]
    original_upsert = KeyedTable.upsert

    def upsert_then_fail(keyed_table, changes_df):
        written_df = original_upsert(keyed_table, changes_df)
        if failure_points and keyed_table == failure_points[0]:
            raise InterruptedError(failure_points.pop(0).location)
        return written_df

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_fail)
    for _ in range(2):
        with pytest.raises(InterruptedError):
            site.ingest(28)

    first_version = site.ingest(28)
    assert rows(first_version.read("receipt"), "record_id", "status", "written") == [
        (1, "new", True),
        (2, "new", True),
    ]
    assert site.ingest(28).folder == first_version.folder
    second_receipt_df = site.ingest(29).read("receipt")
    assert rows(second_receipt_df, "record_id", "status", "written") == [
        (3, "changed", False),
        (4, "unchanged", False),
    ]
    assert rows(site.store.read(), "url", "title") == [
        ("http://a", "first"),
        ("http://b", "same"),
    ]


def test_conversion_applies_incremental_crawl_and_keys_are_stable(site):
    full_path = site.deliver(
        28, make_crawl_record(1, "http://a", make_timestamp(28), "old")
    )
    incremental_path = site.deliver(
        29, make_crawl_record(2, "http://a", make_timestamp(29), "new")
    )
    version = ingest.convert_crawl(
        site.spark,
        full_path,
        site.ledger.location,
        f"{site.root}/converted",
        incremental_path,
    )
    ((doc_id, title),) = rows(version.read("documents"), "doc_id", "title")
    assert (doc_id[:6], title) == ("240128", "new")
    assert rows(ingest.assign_keys(site.spark, full_path, site.ledger.location)) == [
        ("http://a", doc_id, True)
    ]
    assert rows(
        ingest.assign_keys(site.spark, incremental_path, site.ledger.location)
    ) == [("http://a", doc_id, False)]


def test_reprocessing_is_idempotent(spark, folders):
    snapshot = Snapshot(spark, folders["awkward"])
    args = (
        spark,
        snapshot.working_store().location,
        *snapshot.paths("config_lines", "model_weights"),
        AS_OF,
        NO_LIMIT,
    )
    assert not ingest.reprocess_store(*args).isEmpty()
    assert ingest.reprocess_store(*args).isEmpty()


def test_ingest_accepts_custom_decoder(site):
    def parse(content: bytes) -> dict:
        title, paragraph = content.decode().split("|")
        return {"title": title, "paragraphs": [paragraph]}

    payloads = enumerate(
        base64.b64encode(content).decode() for content in (b"Title|text", b"no bar")
    )
    crawl_path = site.deliver(
        28,
        *(
            make_crawl_record(i, f"u{i}", make_timestamp(28), "") | {"payload": encoded}
            for i, encoded in payloads
        ),
    )
    ingest.ingest_crawl(
        site.spark, crawl_path, *site.locations, decoder=make_python_decoder(parse)
    )
    assert rows(site.store.read(), "url", "title", "body") == [("u0", "Title", "text")]
    assert rows(
        require_latest_version(site.spark, site.locations[-1]).read("reject_counts")
    ) == [("decode_failed", 1)]


def test_upsert_keeps_last_record_per_url_in_text_file(site, tmp_path):
    lines = (
        f"u{i % 5}\t{payload(title=f'v{i}', paragraphs=['p'])}\n" for i in range(50)
    )
    (tmp_path / "crawl").write_text("".join(lines))
    ingest.upsert_crawl(
        site.spark, str(tmp_path / "crawl"), site.store.location, site.ledger.location
    )
    assert rows(site.store.read(), "url", "title") == [
        (f"u{i}", f"v{45 + i}") for i in range(5)
    ]


def test_snapshot_ingest_does_not_require_success_markers(spark, folders, unmarked):
    ingested_rows = rows(ingest_queries.ingest_crawl(spark, unmarked))
    assert ingested_rows and ingested_rows == rows(
        ingest_queries.ingest_crawl(spark, folders["shared"])
    )
