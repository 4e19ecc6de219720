"""Small test cases with hand-computed expected results, independent of the project's reference SQL."""

from datetime import date
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from contentrec.queries import categories, corpus, related, training
from contentrec.sources import schemas
from tests.support import make_timestamp, payload, rows


@pytest.fixture
def result(spark, tmp_path):
    """Provide a function that runs a query on the given tables and config file lines and returns sorted rows."""
    run_ids = count()

    def run_query(
        query, config: dict[str, list[str]] | None = None, **tables: list[dict]
    ) -> list[tuple]:
        input_dir = tmp_path / str(next(run_ids))
        input_dir.mkdir()
        tables["config_lines"] = [
            {"file_name": file_name, "line_no": line_no, "raw_line": line}
            for file_name, lines in (config or {}).items()
            for line_no, line in enumerate(lines, 1)
        ]
        for table_name, records in tables.items():
            schema = to_arrow_schema(
                StructType.fromDDL(getattr(schemas, table_name.upper()))
            )
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                input_dir / f"{table_name}.parquet",
            )
        return rows(query(spark, str(input_dir)))

    return run_query


def documents(*overrides: dict) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "updated_at": make_timestamp(20),
            "created_at": make_timestamp(20),
        }
        | fields
        for doc_id, fields in zip("abcdefgh", overrides)
    ]


def test_attach_source_prefers_prefix_over_domain_then_longest_match(result):
    config = {
        "source_domain": [
            "x.example\tOld\t-\t9",
            "X.example\tX\t-\t1",
            "n.x.example\tNews\t-\t2",
            "test\tAny\t-\t5",
        ],
        "source_prefix": [
            "http://x.example/a\tA\t-\t3",
            "http://x.example/ab\tAB\t-\t4",
            "http://y.exa\tY\t-\t6",
        ],
    }
    docs = documents(
        {"url": "http://x.example/abc", "host": "x.example"},
        {"url": "https://x.example/abc", "host": "x.example"},
        {"url": None, "host": "m.N.x.example"},
        {"url": "http://notx.example/a", "host": "notx.example"},
        {"url": "http://y.example", "host": None},
        {"url": "http://y.ex.test", "host": "y.ex.test"},
    )
    assert result(categories.attach_source, config, doc_store=docs) == [
        ("a", "AB", 4, "prefix"),
        ("b", "X", 1, "domain"),
        ("c", "News", 2, "domain"),
        ("d", None, None, None),
        ("e", "Y", 6, "prefix"),
        ("f", "Any", 5, "domain"),
    ]
    assert result(categories.attach_source, doc_store=docs[:1]) == [
        ("a", None, None, None)
    ]


def test_inlinks_match_exactly_and_are_deduplicated(result):
    config = {"category_inlink": ["s\thttp://x/1\tSport\t-", "s\thttp://x/2\tArts\t-"]}
    docs = documents(
        {"inlinks": ["http://x/1", None, "http://x/2", "http://x/1"]},
        {"inlinks": ["http://x/1/"]},
        {},
    )
    expected = [("a", "Arts;Sport", 2), ("b", "", 0), ("c", "", 0)]
    assert result(categories.category_by_inlink, config, doc_store=docs) == expected


def test_section_category_uses_longest_domain_with_matching_rule(result):
    config = {
        "category_section": [
            "x.example\tGames\tSport",
            "x.example\tfilm\tArts",
            "n.x.example\tgames\tChess",
        ]
    }
    sections = (" GAMES ", "film", "cars", None)
    docs = documents(
        *({"host": "N.x.example", "site_category": section} for section in sections)
    )
    expected = [
        ("a", "Chess", "n.x.example"),
        ("b", "Arts", "x.example"),
        ("c", None, None),
        ("d", None, None),
    ]
    assert result(categories.category_by_section, config, doc_store=docs) == expected


def test_breadcrumb_depth_takes_precedence_over_domain_length(result):
    config = {
        "category_crumbs": [
            "x.example\thome,sport\tSport",
            "x.example\thome\tAll",
            "n.x.example\thome\tNews",
        ]
    }
    breadcrumb_paths = (
        ["Home", None, " ", " Sport", "Golf"],
        ["home", "cars"],
        ["sport"],
    )
    docs = documents(
        *({"host": "n.x.example", "breadcrumbs": path} for path in breadcrumb_paths)
    )
    expected = [("a", "Sport", 2), ("b", "News", 1), ("c", None, 0)]
    assert (
        result(categories.category_by_breadcrumbs, config, doc_store=docs) == expected
    )


def test_url_prefix_match_ignores_scheme_and_is_case_sensitive(result):
    config = {"category_url": ["x.ex\tAll", "x.example/sp\tSport"]}
    docs = documents(
        *(
            {"url": url}
            for url in (
                "ftp://x.example/sport",
                "x.example:80/sport",
                "http://X.example/sp",
            )
        )
    )
    expected = [("a", "Sport", "x.example/sp"), ("b", "All", "x.ex"), ("c", None, None)]
    assert result(categories.category_by_url, config, doc_store=docs) == expected


def test_category_expansion_is_not_transitive(result):
    config = {"category_expand": ["A\tk\t B ,,A", "B\tk\tC"]}
    docs = documents(
        {"categories": ["A", None], "tags": ["k"]},
        {"categories": ["A"], "tags": ["K"]},
        {"tags": ["k"]},
    )
    expected = [("a", "A", False), ("a", "B", True), ("b", "A", False)]
    assert result(categories.expand_categories, config, doc_store=docs) == expected


def test_category_is_attributed_to_first_handler_that_assigns_it(result):
    config = {
        "category_inlink": ["s\tlist\tSport\t-", "s\tother\tGolf\t-"],
        "category_section": ["x\tgreen\tGolf"],
        "category_crumbs": ["x\thome\tLocal"],
        "category_url": ["x/\tSite"],
        "category_expand": ["Golf\topen\tMajor,Site", "Stored\topen\tNever"],
    }
    terms = (("ball", 2.0), ("<bias>", -1.0))
    weights = [
        {"model_name": "section", "class_label": "Sport", "term": term, "weight": w}
        for term, w in terms
    ]
    page = {
        "title": "Ball",
        "url": "http://x/1",
        "host": "x",
        "site_category": "Green",
        "breadcrumbs": ["Home"],
    }
    docs = documents(
        page
        | {"inlinks": ["list", "other"], "tags": ["open"], "categories": ["Stored"]},
        {"title": "t"},
    )
    assert result(
        categories.apply_category_handlers,
        config,
        doc_store=docs,
        model_weights=weights,
    ) == [
        ("a", "Golf", "inlink"),
        ("a", "Local", "crumbs"),
        ("a", "Major", "expand"),
        ("a", "Site", "url"),
        ("a", "Sport", "model"),
    ]


def test_textrank_ranks_middle_of_three_words_first(result):
    # The three scores always sum to 3, so each iteration updates the middle score as m = 2.7 - 0.85 m, starting at 1.
    middle_score = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**10
    docs = documents(
        {"title": "Zebra the", "body": "meets. Ant ant"},
        {"body": "alone"},
        {"body": "the"},
    )
    assert result(
        corpus.textrank_keywords, {"stop_words": ["the"]}, doc_store=docs
    ) == [
        ("a", "ant", pytest.approx((3 - middle_score) / 2), 2),
        ("a", "meets", pytest.approx(middle_score), 1),
        ("a", "zebra", pytest.approx((3 - middle_score) / 2), 3),
        ("b", "alone", pytest.approx(0.15), 1),
    ]


def test_keyword_relations_use_jaccard_similarity(result):
    docs = documents(*({"body": body} for body in ("x y", "X Y", "x z", "z")))
    expected = [
        ("x", "y", 2, 2 / 3, 1),
        ("x", "z", 1, 1 / 4, 2),
        ("y", "x", 2, 2 / 3, 1),
        ("z", "x", 1, 1 / 4, 1),
    ]
    assert result(corpus.keyword_relations, doc_store=docs) == expected


def test_burst_score_compares_current_day_with_previous_five_days(result):
    dated_texts = (
        (30, "flood flood rain"),
        (30, "Flood"),
        (25, "rain"),
        (24, "rain flood"),
        (31, "rain"),
        (29, "sun"),
    )
    docs = documents(
        *(
            {"published_at": make_timestamp(day), "body": body}
            for day, body in dated_texts
        )
    )
    assert result(
        corpus.hot_topics, {"hot_01": ["RAIN", "flood alert"]}, doc_store=docs
    ) == [
        ("flood", 2, 0, 3.0, 1, False),
        ("rain", 1, 1, pytest.approx(10 / 6), 2, True),
    ]


def test_near_duplicates_rank_last_and_only_latest_line_per_document_is_exported(
    result,
):
    raw_lines = [
        "a\t1\t1\told,,,0.5",
        "a\t1\t1\tp,,,0.96\tq,,,0.7\tt,,,0.0625\tr,,,0.69\ts,,,0.0625",
        "b\t1\t1",
    ]
    records = [
        {"line_id": line_id, "raw_line": line} for line_id, line in enumerate(raw_lines)
    ]
    assert result(related.rerank_related, neighbor_lines=records) == [
        (0, 1, "a", "old", 0.5),
        (1, 1, "a", "r", 0.69),
        (1, 2, "a", "t", 0.0625),
        (1, 3, "a", "s", 0.0625),
        (1, 4, "a", "q", -0.7),
        (1, 5, "a", "p", -0.96),
        (2, 0, "b", None, None),
    ]
    expected = [("a", 5, "r,690;t,63;s,63;q,-700;p,-960"), ("b", 0, "")]
    assert result(related.export_related, neighbor_lines=records) == expected


def test_dense_features_use_latest_dump_in_three_day_window(result):
    day = date(2024, 1, 30)

    def make_dump(item_id, dump_day, hour, score, item_ts=None):
        keys = {
            "dump_id": dump_day * 10 + item_id,
            "user_id": 1,
            "request_id": "r",
            "item_id": item_id,
        }
        return keys | {
            "dt": date(2024, 1, dump_day),
            "ts": make_timestamp(dump_day, hour),
            "item_ts": item_ts,
            "score": score,
        }

    dumps = [
        make_dump(1, 28, 1, 99.0),
        make_dump(1, 29, 23, 2.0, make_timestamp(29, 21, 30)),
        make_dump(2, 28, 0, 4.0, make_timestamp(29)),
    ]
    dumps += [
        make_dump(3, 30, 5, 10.0),
        make_dump(4, 30, 6, float("inf")),
        make_dump(5, 27, 0, -50.0),
        make_dump(9, 30, 0, 70.0),
    ]
    sessions = [
        {
            "user_id": 1,
            "request_id": "r",
            "item_id": item_id,
            "dt": day,
            "ts": make_timestamp(30),
        }
        for item_id in range(1, 6)
    ]
    assert result(
        training.dense_features, feature_dumps=dumps, session_logs=sessions
    ) == [
        (day, 1, "r", 1, 0.0, 1.5, 23),
        (day, 1, "r", 2, 0.25, 0.0, 0),
        (day, 1, "r", 3, 1.0, None, 5),
        (day, 1, "r", 4, None, None, 6),
    ]


def test_coverage_counts_occurrences_and_separates_feature_named_total_from_summary_row(
    result,
):
    raw_lines = [
        "r\t1\tx:1\tx:0\ttotal:2",
        "r\t0\tx:-1",
        "r\t2\tx:3",
        "r\t1",
        "r\t1\tx:broken",
    ]
    records = [
        {"sample_id": i, "dt": date(2024, 1, 30), "raw_line": line}
        for i, line in enumerate(raw_lines)
    ]
    expected = [
        (False, "total", 1, 0, 1, 0),
        (False, "x", 2, 2, 1, 1),
        (True, "total", 4, 4, 4, 4),
    ]
    assert result(training.feature_coverage, sample_lines=records) == expected
