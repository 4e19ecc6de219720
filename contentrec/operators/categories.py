"""Document categorisation through a configurable chain of handlers.

A handler maps documents to ``(doc_id, category)`` proposals. An optional ``requires`` column names a
category that an earlier handler must have assigned. Each handler reads only the columns it needs, and
all proposals are resolved in a single aggregation regardless of the number of handlers.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.lists import last_per_key, empty_if_null
from contentrec.models.linear import positive_margins
from contentrec.operators import rules
from contentrec.operators.terms import with_terms
from contentrec.sources.config import stop_words

Handler = Callable[[DataFrame], DataFrame]

INGEST_HANDLERS = ("model", "inlink")
ALL_HANDLERS = ("model", "inlink", "section", "crumbs", "url", "expand")


def build_handlers(
    names: Sequence[str],
    config: DataFrame,
    weights: DataFrame | None = None,
    *,
    reuse_terms: bool = False,
) -> dict[str, Handler]:
    """Return the named built-in handlers in order. ``stored`` proposes a document's existing categories.

    ``model`` requires the section model's ``weights``. With ``reuse_terms`` it reads the documents' ``terms``
    instead of their text.
    """

    def predict_categories(documents: DataFrame) -> DataFrame:
        terms = documents if reuse_terms else with_terms(documents, stop_words(config))
        return positive_margins(terms, weights).select(
            "doc_id", F.col("class_label").alias("category")
        )

    registry = {
        "stored": lambda documents: documents.select(
            "doc_id", F.explode("categories").alias("category")
        ),
        "model": predict_categories,
        "inlink": partial(rules.category_by_inlink, config=config),
        "section": partial(rules.category_by_section, config=config),
        "crumbs": partial(rules.category_by_breadcrumbs, config=config),
        "url": partial(rules.category_by_url, config=config),
        "expand": partial(rules.category_by_keyword, config=config),
    }
    unknown = sorted(set(names) - set(registry))
    if unknown or not names:
        raise ValueError(
            f"choose handlers from {', '.join(registry)}; got {list(names)}"
        )
    return {name: registry[name] for name in names}


def _propose_categories(
    documents: DataFrame, step: int, name: str, handler: Handler
) -> DataFrame:
    proposals = handler(documents)
    columns = [
        column
        for column in ("doc_id", "category", "requires")
        if column in proposals.columns
    ]
    return proposals.select(
        *columns, F.lit(step).alias("step"), F.lit(name).alias("first_handler")
    )


def _drop_unmet_proposals(proposals: Column, step: int) -> Column:
    """Drop proposals from ``step`` whose required category was not assigned by an earlier step."""

    def is_met(proposal: Column) -> Column:
        return F.exists(
            proposals,
            lambda other: (other["step"] < step)
            & (other["category"] == proposal["requires"]),
        )

    return F.filter(
        proposals,
        lambda item: (item["step"] != step) | item["requires"].isNull() | is_met(item),
    )


def collect_categories(
    documents: DataFrame, handlers: Mapping[str, Handler]
) -> DataFrame:
    """Return ``doc_id`` and ``gathered``, an array of ``(category, first_handler)`` sorted by category."""
    step_dfs = [
        _propose_categories(documents, step, *entry)
        for step, entry in enumerate(handlers.items())
    ]
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), step_dfs)
    proposal = F.struct(
        "step", *(name for name in unioned.columns if name not in ("doc_id", "step"))
    )
    proposals = F.col("proposals")
    doc_proposals = unioned.groupBy("doc_id").agg(
        F.collect_set(F.when(F.isnotnull("category"), proposal)).alias("proposals")
    )
    for step, step_df in enumerate(step_dfs):
        if "requires" in step_df.columns:
            doc_proposals = doc_proposals.withColumn(
                "proposals", _drop_unmet_proposals(proposals, step)
            )
    first_per_category = last_per_key(F.sort_array(proposals, asc=False), "category")
    categories = F.transform(
        first_per_category,
        lambda item: F.struct(
            item["category"].alias("category"),
            item["first_handler"].alias("first_handler"),
        ),
    )
    return doc_proposals.select("doc_id", categories.alias("gathered"))


def apply_handlers(documents: DataFrame, handlers: Mapping[str, Handler]) -> DataFrame:
    """Set ``categories`` on every document, recording in ``gathered`` which handler first assigned each."""
    categorised = documents.join(
        collect_categories(documents, handlers), "doc_id", "left"
    )
    return categorised.withColumn("categories", empty_if_null("gathered.category"))
