"""Tests for the physical plan properties that let each step scale to a large store."""

import re
from collections.abc import Iterator

import pytest

from contentrec.functions.times import DAY
from contentrec.operators import documents, features, impressions, terms
from contentrec.queries import categories
from contentrec.queries.snapshot import AS_OF, LAST_DAY, Snapshot
from contentrec.sources import schemas, tables
from contentrec.sources.feeds import filter_accepted, decode_crawl
from contentrec.sources.keyed import KeyedTable
from contentrec.sources.samples import parse_samples
from tests.support import rows


@pytest.fixture
def data(spark, folders):
    return Snapshot(spark, folders["shared"])


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def get_shuffle_columns(plan_text: str) -> list[str]:
    """Return the input columns of each shuffle in a formatted plan."""
    return re.findall(r"\) Exchange\n(.*)", plan_text)


def iter_operators_per_scan(df) -> Iterator[list[str]]:
    """Yield the downstream operator names for each file scan that is not broadcast."""

    def walk(node, downstream: list[str]) -> Iterator[list[str]]:
        if node.nodeName().startswith("Scan") and "BroadcastExchange" not in downstream:
            yield downstream
        for i in range(node.children().size()):
            yield from walk(node.children().apply(i), [node.nodeName(), *downstream])

    return walk(df._jdf.queryExecution().executedPlan().initialPlan(), [])


def test_time_and_key_range_filters_are_pushed_down(data, plan):
    assert "GreaterThan(updated_at" in plan(
        documents.recent_documents(data.documents(), AS_OF, DAY), "formatted"
    )
    assert "LessThan(doc_id,240131)" in plan(
        documents.documents_in_key_range(data.documents(), LAST_DAY), "formatted"
    )


@pytest.mark.usefixtures("as_if_large")
def test_label_impressions_pushes_down_date_filters_and_shuffles_dumps_once(data, plan):
    logs = data.read("feature_dumps", schemas.FEATURE_DUMPS), data.read(
        "session_logs", schemas.SESSION_LOGS
    )
    labeled_df = impressions.label_impressions(*logs, [LAST_DAY])
    plan_text = plan(labeled_df, "formatted")
    assert (
        "GreaterThanOrEqual(dt,2024-01-28)" in plan_text
        and "EqualTo(dt,2024-01-30)" in plan_text
    )
    assert "feature_value" not in plan_text
    assert (
        sum("dump#" in exchange for exchange in get_shuffle_columns(plan_text)) == 1
        and "Generate" not in plan_text
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("broadcast_bytes", [0, tables.MAX_BROADCAST_FILE_BYTES])
def test_batch_lookup_does_not_shuffle_store_or_ledger(
    data, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_FILE_BYTES", broadcast_bytes)
    for table in data.working_tables():
        batch = table.upsert(table.read().limit(3))
        table_ops, *_ = iter_operators_per_scan(table.rows_for(batch))
        assert any("Join" in op for op in table_ops) and "Exchange" not in table_ops


@pytest.mark.usefixtures("as_if_large")
def test_upsert_shuffles_only_updates(data, monkeypatch):
    store = data.working_store()
    original_write = KeyedTable._write
    merged_dfs = []
    monkeypatch.setattr(
        KeyedTable,
        "_write",
        lambda *args: merged_dfs.append(args[2]) or original_write(*args),
    )
    store.upsert(store.read())
    table_ops, *update_ops = iter_operators_per_scan(*merged_dfs)
    assert "Exchange" not in table_ops and all(
        ops.count("Exchange") == 1 for ops in update_ops
    )


@pytest.mark.usefixtures("as_if_large")
def test_inverted_index_shuffles_sorted_postings_once(data, plan):
    plan_text = plan(
        terms.inverted_index(terms.term_counts(data.documents(), [])), "formatted"
    )
    assert (
        sum(
            "doc_id#" in exchange or "postings#" in exchange
            for exchange in get_shuffle_columns(plan_text)
        )
        == 1
    )


def test_encoding_with_small_dictionary_does_not_shuffle(data, plan):
    samples = parse_samples(data.read("sample_lines", schemas.SAMPLE_LINES))
    dictionary = data.spark.createDataFrame(
        [("a", 5)], "feature_name string, feature_id bigint"
    )
    assert "Exchange" not in plan(features.encode(samples, dictionary))


@pytest.mark.usefixtures("as_if_large")
def test_rules_over_broadcast_threshold_use_shuffle_join_with_same_result(
    data, plan, monkeypatch
):
    broadcast_rows = rows(categories.attach_source(data.spark, data.folder))
    monkeypatch.setattr(tables, "MAX_BROADCAST_FILE_BYTES", 0)
    shuffled_df = categories.attach_source(data.spark, data.folder)
    assert "Broadcast" not in plan(shuffled_df)
    assert rows(shuffled_df) == broadcast_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "query",
    [
        categories.attach_source,
        categories.category_by_section,
        categories.category_by_url,
    ],
)
def test_rule_matching_prunes_body_column_and_does_not_shuffle_documents(
    data, plan, query
):
    lines = plan(query(data.spark, data.folder)).splitlines()
    assert not [
        line
        for line in lines
        if "body#" in line or "NestedLoop" in line or "Cartesian" in line
    ]
    assert not [
        line
        for line in lines
        if "SortMergeJoin" in line or "hashpartitioning(doc_id" in line
    ]


def test_filtering_parsed_rows_does_not_parse_them_again(data, plan):
    assert (
        plan(
            filter_accepted(
                decode_crawl(data.read("crawl_records", schemas.CRAWL_RECORDS))
            )
        ).count("from_json")
        == 1
    )
    valid_df = filter_accepted(
        parse_samples(data.read("sample_lines", schemas.SAMPLE_LINES))
    )
    assert plan(valid_df).count("regexp_extract_all") == 2


def test_term_counts_tokenizes_once_without_shuffle(data, plan):
    plan_text = plan(terms.term_counts(data.documents(), ["the"]))
    assert plan_text.count("regexp_extract_all") == 1 and "Exchange" not in plan_text
