"""Queries that parse the article feeds, score their text and select categories and tags."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions import predictions, text
from contentrec.functions.lists import join_non_null
from contentrec.functions.times import utc_midnight
from contentrec.models.linear import compute_margins, read_weights
from contentrec.operators import checks
from contentrec.operators.tagging import CATEGORY_CANDIDATES, TAG_CANDIDATES
from contentrec.operators.terms import with_terms
from contentrec.plans import tagging
from contentrec.queries.snapshot import LAST_DAY, Snapshot
from contentrec.sources import schemas
from contentrec.sources.feeds import (
    CRAWL_FEED,
    PARTNER_FEED,
    Feed,
    filter_accepted,
    parse_partner_lines,
)
from contentrec.sources.tables import spread

SECTIONS = ("Abroad", "Contests", "Culture", "Learning", "Living", "Motoring")

# Models are trained on documents created before this timestamp and applied to the rest.
TRAINING_CUTOFF = utc_midnight(LAST_DAY)

FEED_TABLES = {CRAWL_FEED: "crawl_records", PARTNER_FEED: "partner_articles"}


def _read_articles(data: Snapshot, feed: Feed) -> DataFrame:
    return feed.articles(feed.read_to_parse(data.spark, data.path(FEED_TABLES[feed])))


def _read_classifier_outputs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spread(
        Snapshot(spark, sf_dir).read("classifier_outputs", schemas.CLASSIFIER_OUTPUTS),
        "call_id",
    )


def _tag_batch(
    data: Snapshot, feed: Feed, models: str | None = None, tag_models: str | None = None
) -> DataFrame:
    input_paths = [
        *data.paths(FEED_TABLES[feed], "config_lines"),
        models or data.path("model_weights"),
    ]
    version = tagging.tag_feed(
        data.spark,
        feed.name,
        *input_paths,
        data.output("tagged"),
        tag_models=tag_models
    )
    tagged = filter_accepted(version.read("tagged"))
    label_columns = (join_non_null(name).alias(name) for name in ("categories", "tags"))
    return tagged.select(
        F.col("source_id").alias(feed.id_column), "article_id", *label_columns
    )


def _new_documents(data: Snapshot) -> DataFrame:
    return data.texts().filter(F.col("created_at") >= TRAINING_CUTOFF)


def _top_categories(documents: DataFrame, models: str) -> DataFrame:
    model = tagging.load_classifier(
        documents.sparkSession, models, tagging.CATEGORY_MODEL
    )
    scored = model.with_best_labels(documents, "doc_id", CATEGORY_CANDIDATES)
    exploded = scored.select(
        "doc_id", F.posexplode("predictions").alias("at", "prediction")
    )
    return exploded.select(
        "doc_id", (F.col("at") + 1).cast("bigint").alias("list_rank"), "prediction.*"
    )


def parse_partner_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse each partner line into article ID, title and HTML, with a reject reason for invalid lines."""
    lines = PARTNER_FEED.read(spark, Snapshot(spark, sf_dir).path("partner_articles"))
    return parse_partner_lines(lines).drop("arrived_at", "raw_line")


def strip_html(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Strip HTML tags from each web page, using the same logic as the partner tagger."""
    pages = spread(Snapshot(spark, sf_dir).read("pages", schemas.PAGES), "page_id")
    return pages.select("page_id", text.strip_html("html").alias("plain_text"))


def classifier_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classifier input text for each accepted record in both feeds."""
    data = Snapshot(spark, sf_dir)
    crawl, partner = (
        filter_accepted(_read_articles(data, feed)).select(
            F.lit(feed.name).alias("feed"), "source_id", "article_id", "input_text"
        )
        for feed in FEED_TABLES
    )
    return crawl.distinct().unionByName(partner)


def reject_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count accepted and rejected records by feed, day and reject reason."""
    data = Snapshot(spark, sf_dir)
    crawl, partner = (
        checks.reject_counts(_read_articles(data, feed)).select(
            F.lit(feed.name).alias("feed"), "*"
        )
        for feed in FEED_TABLES
    )
    return crawl.unionByName(partner)


def score_with_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top five labels and their probabilities from the pretrained category model."""
    data = Snapshot(spark, sf_dir)
    return _top_categories(
        with_terms(data.texts(), data.stop_words()), data.path("model_weights")
    )


def parse_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the well-formed labels and scores from external classifier output, preserving their order."""
    outputs = _read_classifier_outputs(spark, sf_dir).withColumnsRenamed(
        {"category_output": "category", "tag_output": "tag"}
    )
    unpivoted = outputs.unpivot("call_id", ["category", "tag"], "list_kind", "answer")
    exploded = unpivoted.select(
        "call_id", "list_kind", F.posexplode(predictions.parse_predictions("answer"))
    )
    return exploded.select(
        "call_id", "list_kind", (F.col("pos") + 1).alias("list_pos"), "col.*"
    )


def select_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select the first category in each classifier output, plus any that score close to it."""
    selected = predictions.select_categories(
        predictions.parse_predictions("category_output")
    )
    return _read_classifier_outputs(spark, sf_dir).select(
        "call_id",
        "article_id",
        join_non_null(selected["class_label"]).alias("categories"),
    )


def select_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Select tags from each classifier output by score or title match."""
    selected = predictions.select_tags(
        predictions.parse_predictions("tag_output"), F.col("title")
    )
    return _read_classifier_outputs(spark, sf_dir).select(
        "call_id", "article_id", join_non_null(selected["class_label"]).alias("tags")
    )


def tag_crawl_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the batch tagger to assign categories and tags to each accepted crawl record."""
    return _tag_batch(Snapshot(spark, sf_dir), CRAWL_FEED)


def tag_partner_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the batch tagger to assign categories and tags to each accepted partner line."""
    return _tag_batch(Snapshot(spark, sf_dir), PARTNER_FEED)


def train_section_classifiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train section classifiers on older documents and return each new document's margin per section."""
    data = Snapshot(spark, sf_dir)
    input_paths = data.paths("doc_store", "config_lines")
    model_path = data.output("section-model")
    tagging.train_section_classifiers(
        spark, *input_paths, model_path, TRAINING_CUTOFF, SECTIONS
    )
    weights = read_weights(spark, model_path, tagging.SECTION_MODEL)
    scored = compute_margins(
        with_terms(_new_documents(data), data.stop_words()), weights
    )
    return scored.withColumn("assigned", F.col("margin") > 0)


def fit_section_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit maximum-margin term weights per section on the full store, in the format the ingest jobs load."""
    data = Snapshot(spark, sf_dir)
    input_paths = data.paths("doc_store", "config_lines")
    return tagging.fit_section_weights(
        spark, *input_paths, data.output("section-weights"), SECTIONS
    ).read("weights")


def train_category_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a category model on older documents and return each new document's top five categories."""
    data = Snapshot(spark, sf_dir)
    model_path = data.output("category-model")
    tagging.train_category_model(
        spark, data.path("doc_store"), model_path, TRAINING_CUTOFF
    )
    return _top_categories(with_terms(_new_documents(data), ()), model_path)


def train_tag_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a tag model on older documents and tag each new document using the tagger's selection rule."""
    data = Snapshot(spark, sf_dir)
    model_path = data.output("tag-model")
    tagging.train_tag_model(spark, data.path("doc_store"), model_path, TRAINING_CUTOFF)
    model = tagging.load_classifier(spark, model_path, tagging.TAG_MODEL)
    scored = model.with_best_labels(
        with_terms(_new_documents(data), ()), "doc_id", TAG_CANDIDATES
    )
    ranked = F.transform(
        "predictions",
        lambda item, i: item.withField("model_rank", (i + 1).cast("bigint")),
    )
    selected = scored.select(
        "doc_id", F.inline(predictions.select_tags(ranked, F.col("title")))
    )
    return selected.select(
        "doc_id", F.col("class_label").alias("tag"), "model_rank", "score"
    )


def tag_with_trained_models(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train category and tag models on the store's editorial labels, then tag the partner feed."""
    data = Snapshot(spark, sf_dir)
    store_path, config_path = data.paths("doc_store", "config_lines")
    category_model_path = data.output("category-model")
    tag_model_path = data.output("tag-model")
    # Train sequentially so that only one model needs scratch space at a time.
    tagging.train_tag_model(
        spark, store_path, tag_model_path, TRAINING_CUTOFF, config_path
    )
    tagging.train_category_model(
        spark, store_path, category_model_path, TRAINING_CUTOFF, config_path
    )
    return _tag_batch(data, PARTNER_FEED, category_model_path, tag_model_path)
