"""Models must recover the signal planted in synthetic data and generalize to held-out rows."""

from collections import Counter, defaultdict
from datetime import date
from functools import partial
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from contentrec.models import blocks
from contentrec.models.clicks import ClickModel
from contentrec.models.linear import BIAS, LinearModel, read_weights
from contentrec.models.trees import BoostingParams
from contentrec.operators.checks import CheckFailed
from contentrec.operators.terms import with_terms
from contentrec.plans import clicks
from contentrec.plans.training import encode_sample_lines, read_training_days
from contentrec.queries import corpus, related, tagging, training
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.session import run_concurrently
from contentrec.sources.versions import require_latest_version
from tests.support import (
    assert_same_table,
    make_timestamp,
    rows,
    get_shuffle_write_bytes,
)

DOCUMENT_COUNT = 600

LEARNERS = (
    tagging.train_section_classifiers,
    tagging.fit_section_weights,
    tagging.train_category_model,
    tagging.train_tag_model,
    tagging.tag_with_trained_models,
    corpus.topic_model,
    corpus.topic_terms,
    corpus.embed_documents,
    corpus.infer_fresh_documents,
    corpus.keyword_relations_by_topic,
    training.measure_click_model,
    training.logs_to_click_model,
    related.related_by_topics,
    related.related_by_embedding,
)


def theme(doc_id: str) -> str:
    return tagging.SECTIONS[int(doc_id) % len(tagging.SECTIONS)]


def make_synthetic_documents(rng: Random) -> list[dict]:
    """Generate articles that mix general and theme-specific words; the last 20% are recent."""
    documents = []
    for i in range(DOCUMENT_COUNT):
        section = theme(str(i))
        words = [
            f"{rng.choice([section, 'general'])}{rng.randrange(25)}" for _ in range(40)
        ]
        ts = make_timestamp(30, 1) if i >= 0.8 * DOCUMENT_COUNT else make_timestamp(20)
        documents.append(
            {
                "doc_id": str(i),
                "title": "news",
                "body": " ".join(words),
                "created_at": ts,
                "updated_at": ts,
            }
            | {"categories": [f"{section}:Part", None], "tags": [f" {section} ", ""]}
        )
    edge_cases = [
        {"doc_id": "9000", "title": None, "body": None},
        {"doc_id": "9001", "title": None, "body": "unheard"},
    ]
    return documents + [documents[-1] | overrides for overrides in edge_cases]


def make_synthetic_impressions(rng: Random) -> list[dict]:
    """Generate impressions whose click probability depends only on the `match` feature."""
    impressions = []
    for i in range(6000):
        match, day = round(rng.random(), 2), 27 + i % 4
        features = (
            {"match": match, "noise": float(rng.randrange(5)), f"day{day}": 1.0}
            if i % 50
            else {}
        )
        clicked = rng.random() < match**3
        impressions.append(
            dict.fromkeys(["sample_id", "dump_id", "item_id"], i)
            | {
                "user_id": 0,
                "request_id": f"r{i // 40}",
                "dt": date(2024, 1, day),
                "ts": make_timestamp(day),
            }
            | {
                "clicked": clicked,
                "features": [
                    {"feature_name": k, "feature_value": v} for k, v in features.items()
                ],
            }
            | {
                "raw_line": "\t".join(
                    [
                        "r",
                        str(int(clicked)),
                        *(f"{name}:{value}" for name, value in features.items()),
                    ]
                )
            }
        )
    return impressions


@pytest.fixture(scope="module")
def planted(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("planted")
    rng = Random(0)
    tables = dict.fromkeys(
        ["sample_lines", "feature_dumps", "session_logs"],
        make_synthetic_impressions(rng),
    ) | {
        "doc_store": make_synthetic_documents(rng),
        "partner_articles": [
            {
                "line_id": i,
                "arrived_at": make_timestamp(30),
                "raw_line": f"{i}\tnews\t<p>{name}1 {name}2 {name}3</p>",
            }
            for i, name in enumerate(tagging.SECTIONS)
        ],
        "config_lines": [
            {"file_name": "stop_words", "line_no": 1, "raw_line": "news"},
            {
                "file_name": "feature_dict",
                "line_no": 1,
                "raw_line": "noise\t5000000000",
            },
        ],
    }
    for name, records in tables.items():
        pq.write_table(pa.Table.from_pylist(records), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def learned(spark, planted) -> dict:
    """Return the result of each training query. They run concurrently because each leaves most cores idle."""
    return dict(
        zip(
            LEARNERS,
            run_concurrently(
                spark, *(partial(query, spark, planted) for query in LEARNERS)
            ),
        )
    )


def auc(predictions: list[tuple]) -> float:
    pos, neg = (
        np.array([score for label, score in predictions if bool(label) == target])
        for target in (True, False)
    )
    return (np.sign(pos[:, None] - neg).mean() + 1) / 2


def test_join_scoring_matches_broadcast_scoring(spark, folders):
    data = Snapshot(spark, folders["awkward"])
    weights = read_weights(spark, data.path("model_weights"), "tag")
    docs = with_terms(data.documents(), ["the"])
    broadcast_df, joined_df = (
        model.with_best_labels(docs.union(docs), "doc_id", 4)
        .select("doc_id", F.posexplode("predictions"))
        .select("doc_id", "pos", "col.*")
        for model in (LinearModel(weights), LinearModel(weights, max_shipped_weights=0))
    )
    assert_same_table(joined_df.toArrow(), broadcast_df.toArrow())


def test_section_classifiers_assign_true_sections(learned):
    scored = rows(learned[tagging.train_section_classifiers])
    assert len(scored) == (DOCUMENT_COUNT // 5 + 2) * len(tagging.SECTIONS)
    assert all(
        assigned == (label == theme(doc_id) and int(doc_id) < 9000)
        for doc_id, label, _, assigned in scored
    )


def test_category_model_ranks_true_category_first(learned):
    scored = rows(learned[tagging.train_category_model])
    scores = np.array([row[3] for row in scored]).reshape(DOCUMENT_COUNT // 5 + 2, 5)
    assert (np.diff(scores) <= 0).all() and (scores.sum(axis=1) <= 1 + 1e-12).all()
    assert all(
        label == f"{theme(doc_id)}:Part"
        for doc_id, rank, label, _ in scored
        if rank == 1 and int(doc_id) < 9000
    )


def test_tag_model_predicts_true_tag(learned):
    tagged = [
        row[:3] for row in rows(learned[tagging.train_tag_model]) if int(row[0]) < 9000
    ]
    assert tagged == [
        (str(doc_id), theme(str(doc_id)), 1)
        for doc_id in range(DOCUMENT_COUNT * 4 // 5, DOCUMENT_COUNT)
    ]


def test_tagger_works_with_trained_models(learned):
    tagged = rows(learned[tagging.tag_with_trained_models], "categories", "tags")
    top_labels = [tuple(labels.split(";")[0] for labels in row) for row in tagged]
    assert top_labels == [(f"{name}:Part", name) for name in tagging.SECTIONS]


def test_topic_proportions_sum_to_one(learned):
    mixtures = {}
    for doc_id, _, proportion in rows(learned[corpus.topic_model]):
        mixtures.setdefault(doc_id, []).append(proportion)
    assert len(mixtures) == DOCUMENT_COUNT + 1
    assert all(
        min(mixture) >= 0 and sum(mixture) == pytest.approx(1, abs=1e-9)
        for mixture in mixtures.values()
    )


def test_topic_terms_preserve_token_counts_and_recover_each_theme(learned, planted):
    bodies = (
        pq.read_table(f"{planted}/doc_store.parquet")["body"].drop_null().to_pylist()
    )
    by_topic = defaultdict(list)
    term_counts = Counter()
    for topic, term, count, rank in (
        learned[corpus.topic_terms].orderBy("topic", "list_rank").collect()
    ):
        by_topic[topic].append((-count, term))
        term_counts[term] += count
        assert rank == len(by_topic[topic])
    assert term_counts == Counter(" ".join(bodies).lower().split())
    assert all(terms == sorted(terms) for terms in by_topic.values())
    top_themes = [
        [term[:3] for _, term in terms if not term.startswith("general")][:5]
        for terms in by_topic.values()
    ]
    recovered_themes = {themes[0] for themes in top_themes if len(set(themes)) == 1}
    assert recovered_themes == {name[:3].lower() for name in tagging.SECTIONS}


def test_fresh_documents_share_theme_with_nearest_older_neighbor(learned):
    for column in ("topic_shares", "embedding"):
        inferred = rows(
            learned[corpus.infer_fresh_documents], "doc_id", "is_fresh", column
        )
        doc_ids, is_fresh, vectors = map(
            np.array, zip(*(row for row in inferred if int(row[0]) < 9000))
        )
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        nearest = doc_ids[~is_fresh][
            (vectors[is_fresh] @ vectors[~is_fresh].T).argmax(axis=1)
        ]
        assert (
            list(map(theme, nearest)) == list(map(theme, doc_ids[is_fresh]))
            and len(nearest) == DOCUMENT_COUNT // 5
        )
        assert ("9000", True, None) in inferred
    assert rows(
        learned[corpus.infer_fresh_documents].filter("doc_id = '9001'"), "topic_shares"
    ) == [([0.05] * 20,)]


def test_section_weights_reach_near_optimal_loss(learned, planted):
    docs = pq.read_table(f"{planted}/doc_store.parquet").to_pylist()
    term_sets = [{*(row["body"] or "").lower().split(), BIAS} for row in docs]
    vocabulary = sorted(set().union(*term_sets))
    fitted = {row[1:3]: row[3] for row in rows(learned[tagging.fit_section_weights])}
    features = np.array(
        [[term in term_set for term in vocabulary] for term_set in term_sets], float
    )
    labels = np.array(
        [
            [
                2.0 * row["categories"][0].startswith(name) - 1
                for name in tagging.SECTIONS
            ]
            for row in docs
        ]
    )

    def compute_hinge_losses(weights):
        return (1 - labels * (features @ weights)).clip(0).mean(axis=0) + 0.005 * (
            weights**2
        ).sum(axis=0)

    # Approximate the minimum loss with a long run of plain subgradient descent.
    optimum = np.zeros((len(vocabulary), len(tagging.SECTIONS)))
    for step in range(1, 5001):
        optimum += (
            features.T
            @ (labels * (labels * (features @ optimum) < 1))
            / len(term_sets)
            / 0.01
            - optimum
        ) / step
    weights = np.array(
        [
            [fitted.get((name, term), 0) for name in tagging.SECTIONS]
            for term in vocabulary
        ]
    )
    assert (
        compute_hinge_losses(weights) <= 1.05 * compute_hinge_losses(optimum) + 0.002
    ).all()


def test_every_document_with_tokens_has_an_embedding(learned):
    vectors = dict(rows(learned[corpus.embed_documents]))
    matrix = np.array(list(vectors.values()))
    assert (
        matrix.shape == (DOCUMENT_COUNT + 1, 64)
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


def test_click_model_learns_rare_predictive_feature(spark):
    def make_sample(i: int) -> tuple:
        is_rare = i % 200 == 0
        return int(is_rare or i % 97 == 0), [(3, i % 7 / 7), *[(10**12, 1.0)] * is_rare]

    schema = (
        "label int, features array<struct<feature_id: bigint, feature_value: double>>"
    )
    samples = spark.createDataFrame(map(make_sample, range(8000)), schema)
    model = ClickModel.fit(samples, BoostingParams(tree_count=2, max_depth=2))
    assert dict(rows(model.importances(spark)))[10**12] > 0.9
    by_feature_count = model.score(samples).groupBy(F.size("features"))
    assert rows(by_feature_count.agg(F.avg("click_score") > 0.5)) == [
        (1, False),
        (2, True),
    ]


@pytest.mark.parametrize(
    "query", [related.related_by_topics, related.related_by_embedding]
)
def test_related_documents_share_theme(learned, query):
    pairs = rows(learned[query].filter("doc_id <> '9001'"), "doc_id", "other_id")
    assert len(set(pairs)) == 20 * DOCUMENT_COUNT
    assert (
        np.mean(
            [
                theme(doc_id) == theme(other_id) and doc_id != other_id
                for doc_id, other_id in pairs
            ]
        )
        > 0.9
    )


def test_keyword_relations_are_dominated_by_one_theme_per_topic(learned):
    relations = learned[corpus.keyword_relations_by_topic].filter(
        "keyword NOT LIKE 'general%'"
    )
    by_theme = relations.groupBy("topic", F.substring("keyword", 1, 3)).agg(
        F.sum("shared_docs").alias("weight")
    )
    dominant, total = np.sum(
        rows(
            by_theme.groupBy("topic")
            .agg(F.max("weight"), F.sum("weight"))
            .drop("topic")
        ),
        axis=0,
    )
    assert dominant / total > 0.75


def test_evaluation_reports_train_and_test_metrics_after_each_tree(learned):
    metrics = {
        (split, tree): value
        for tree, split, _, value in rows(learned[training.measure_click_model])
    }
    assert set(metrics) == {
        (split, tree) for split in ("train", "test") for tree in range(1, 31)
    }
    assert metrics["test", 30] > 0.8 and metrics["train", 30] >= metrics["train", 1]


def test_click_model_is_published_only_if_reloaded_model_matches(
    spark, planted, tmp_path, monkeypatch
):
    training_path = str(tmp_path / "training")
    model_path = str(tmp_path / "model")
    encode_sample_lines(
        spark,
        *Snapshot(spark, planted).paths("sample_lines", "config_lines"),
        training_path,
    )
    version = clicks.train_click_model(
        spark, training_path, model_path, LAST_DAY, tree_count=3
    )
    importance = sorted(
        rows(version.read("importance"), "list_rank", "feature_name", "importance")
    )
    assert importance[0][1] == "match" and sum(
        row[2] for row in importance
    ) == pytest.approx(1)
    assert {row[1] for row in importance} == {
        "match",
        "noise",
        "day28",
        "day29",
        "day30",
    }
    assert "Tree 2" in Path(version.path("model/trees.txt")).read_text()

    model = clicks.load_click_model(spark, model_path)
    held_out = model.score(
        read_training_days(spark, training_path, "encoded", [date(2024, 1, 27)])
    )
    assert auc(rows(held_out.select(F.col("label") == "1", "click_score"))) > 0.8

    monkeypatch.setattr(ClickModel, "load", lambda *_: model)
    with pytest.raises(CheckFailed):
        clicks.train_click_model(
            spark, training_path, model_path, LAST_DAY, tree_count=1
        )
    assert require_latest_version(spark, model_path).folder == version.folder


def test_model_trained_on_logs_predicts_next_day_clicks(learned):
    scored = rows(learned[training.logs_to_click_model], "label", "click_score")
    assert len(scored) == 1500 and all(0 <= score <= 1 for _, score in scored)
    assert auc(scored) > 0.8


@pytest.mark.usefixtures("as_if_large")
def test_join_scoring_does_not_shuffle_document_label_pairs(spark):
    labels = spark.range(500).selectExpr(
        "string(id) AS class_label", "id / 64D AS weight"
    )
    weights = labels.select(
        "class_label", F.explode(F.lit([BIAS, "common"])).alias("term"), "weight"
    )
    docs = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.lit(["common", "unknown"]).alias("terms")
    )
    bytes_before = get_shuffle_write_bytes(spark)
    scored = LinearModel(weights, max_shipped_weights=0).with_best_labels(
        docs, "doc_id", 2
    )
    assert rows(scored, "predictions.class_label") == [(["499", "498"],)] * 4000
    assert get_shuffle_write_bytes(spark) - bytes_before < 500 * 4000
