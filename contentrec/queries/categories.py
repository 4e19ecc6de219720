"""Queries for source attribution and categorisation of stored documents, using rules and the section model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contentrec.functions.lists import join_non_null
from contentrec.models.linear import positive_margins, read_weights
from contentrec.operators import rules
from contentrec.operators.categories import (
    apply_handlers,
    collect_categories,
    build_handlers,
)
from contentrec.operators.terms import with_terms
from contentrec.plans import ingest
from contentrec.queries.snapshot import Snapshot


def load_rule_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the active rules: the last valid line for each rule file and key."""
    snapshot = Snapshot(spark, sf_dir)
    return ingest.load_rules(
        spark, snapshot.path("config_lines"), snapshot.output("rules")
    ).read("rules")


def ignored_rule_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return skipped or overridden rule file lines so that maintainers can fix them."""
    snapshot = Snapshot(spark, sf_dir)
    return ingest.load_rules(
        spark, snapshot.path("config_lines"), snapshot.output("rules")
    ).read("ignored")


def attach_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's publisher and rank by longest URL prefix match, falling back to longest domain match."""
    snapshot = Snapshot(spark, sf_dir)
    attributed = rules.attach_source(snapshot.documents(), snapshot.config())
    return attributed.select("doc_id", "source_name", "source_rank", "matched_by")


def category_by_inlink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorise each document by the listing pages that link to it."""
    snapshot = Snapshot(spark, sf_dir)
    return apply_handlers(
        snapshot.documents(), build_handlers(["inlink"], snapshot.config())
    ).select(
        "doc_id",
        join_non_null("categories").alias("categories"),
        F.size("categories").cast("bigint").alias("category_count"),
    )


def category_by_section(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorise each document by its section name on the source site."""
    snapshot = Snapshot(spark, sf_dir)
    return rules.category_by_section(snapshot.documents(), snapshot.config())


def category_by_breadcrumbs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorise each document by longest prefix match on its breadcrumbs."""
    snapshot = Snapshot(spark, sf_dir)
    return rules.category_by_breadcrumbs(snapshot.documents(), snapshot.config())


def category_by_url(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Categorise each document by longest prefix match on its URL."""
    snapshot = Snapshot(spark, sf_dir)
    return rules.category_by_url(snapshot.documents(), snapshot.config())


def expand_categories(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's stored categories plus those added by (category, tag) expansion rules."""
    snapshot = Snapshot(spark, sf_dir)
    categorised = collect_categories(
        snapshot.documents(), build_handlers(["stored", "expand"], snapshot.config())
    )
    is_added = (F.col("first_handler") != "stored").alias("is_added")
    return categorised.select("doc_id", F.inline("gathered")).select(
        "doc_id", "category", is_added
    )


def classify_sections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's top-level sections and margins, as predicted by the pretrained classifiers."""
    snapshot = Snapshot(spark, sf_dir)
    weights = read_weights(spark, snapshot.path("model_weights"), ingest.SECTION_MODEL)
    return positive_margins(
        with_terms(snapshot.texts(), snapshot.stop_words()), weights
    )


def apply_category_handlers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the full handler chain and return each document's categories with the first handler to assign each."""
    snapshot = Snapshot(spark, sf_dir)
    input_paths = snapshot.paths("doc_store", "config_lines", "model_weights")
    version = ingest.categorize_documents(
        spark, *input_paths, snapshot.output("categorised")
    )
    return version.read("documents").select("doc_id", F.inline("gathered"))
