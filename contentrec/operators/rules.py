"""Match documents against rule tables by domain, URL prefix, section and breadcrumbs.

Rules overlap, so a plain join would fan out the documents and need a shuffle to select the best match.
Instead, rules are grouped into buckets (the ``shelf`` join key), one per site or host. Each document is joined
to its few candidate buckets, and the best match is selected within the row. As long as a rule table is small
enough to broadcast, the documents are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contentrec.functions.fields import strip
from contentrec.functions.lists import join_non_null, let, empty_if_null
from contentrec.functions.urls import strip_scheme
from contentrec.sources.config import parse_rules
from contentrec.sources.tables import broadcast_if_small, fits_broadcast


def _with_best_rule(
    documents: DataFrame,
    rule_table: DataFrame,
    level: Column,
    bucket_key: Callable[[Column, Column], Column],
    keys: tuple[str, Column],
    priority: Callable[[Column], Column],
    output_col: str,
) -> DataFrame:
    """Add the rule with the highest ``priority`` as ``output_col``. A null priority means no match.

    ``keys`` holds the rule key and the document key. Rules are grouped by ``bucket_key(key, level)``, and documents
    are joined once per level that has rules. Low levels have only a few hot buckets, so the decision to broadcast
    is made per level.
    """
    level_sizes = dict(
        rule_table.groupBy(level)
        .agg(F.sum(F.octet_length(F.to_json(F.struct("*")))))
        .collect()
    )
    buckets = rule_table.groupBy(
        level.alias("level"), bucket_key(F.col(keys[0]), level).alias("shelf")
    )
    buckets = buckets.agg(F.collect_list(F.struct("*")).alias("shelved"))
    joined = documents
    joined = joined.withColumn(
        "candidates", F.array().cast(buckets.schema["shelved"].dataType)
    )
    for level_no, size_bytes in sorted(level_sizes.items()):
        # If the whole table is small enough, reuse a single broadcast for all levels.
        lookup = (
            buckets
            if fits_broadcast(sum(level_sizes.values()))
            else buckets.filter(F.col("level") == level_no)
        )
        lookup = (
            F.broadcast(lookup.drop("level"))
            if fits_broadcast(size_bytes)
            else lookup.drop("level")
        )
        joined = joined.withColumn("shelf", bucket_key(keys[1], F.lit(level_no))).join(
            lookup, "shelf", "left"
        )
        joined = joined.withColumn(
            "candidates", F.concat("candidates", empty_if_null("shelved"))
        ).drop("shelved")
    matching_rules = F.filter("candidates", lambda rule: priority(rule).isNotNull())
    best_match = F.array_max(
        F.transform(
            matching_rules, lambda rule: F.struct(priority(rule), rule.alias("rule"))
        )
    )
    return joined.select(*documents.columns, best_match["rule"].alias(output_col))


def _with_site_rule(
    documents: DataFrame,
    rule_table: DataFrame,
    output_col: str,
    fit: Callable[[Column], Column] = lambda _: F.lit(1),
) -> DataFrame:
    """Add the host or parent-domain rule with the highest positive ``fit``, breaking ties by the longest site."""

    def priority(rule: Column) -> Column:
        return F.when(fit(rule) > 0, F.struct(fit(rule), F.length(rule["site"])))

    def domain_suffix(domain: Column, count: Column) -> Column:
        return F.call_function("substring_index", domain, F.lit("."), -count)

    label_count = F.size(F.split("site", r"\."))
    return _with_best_rule(
        documents,
        rule_table,
        label_count,
        domain_suffix,
        ("site", F.lower("host")),
        priority,
        output_col,
    )


def _with_prefix_rule(
    documents: DataFrame,
    rule_table: DataFrame,
    output_col: str,
    url: Column,
    slashes_before_path: int,
) -> DataFrame:
    """Add the rule with the longest matching prefix of ``url`` as ``output_col``."""

    def host_prefix(text: Column | str) -> Column:
        return F.regexp_substr(text, F.lit(rf"\A(?:[^/]*+/){{{slashes_before_path}}}"))

    def priority(rule: Column) -> Column:
        return F.when(
            F.col("address").startswith(rule["prefix"]), F.length(rule["prefix"])
        )

    def bucket_key(text: Column, length: Column) -> Column:
        return F.when(length == 0, host_prefix(text)).otherwise(F.left(text, length))

    # Bucket prefixes by host. A prefix that ends within the host is truncated to a power-of-two length instead.
    truncated_length = F.pow(2, F.length(F.bin(F.length("prefix"))) - 1).cast("int")
    key_length = F.when(host_prefix("prefix").isNull(), truncated_length).otherwise(0)
    documents = documents.withColumn("address", url)
    keys = ("prefix", F.col("address"))
    return _with_best_rule(
        documents, rule_table, key_length, bucket_key, keys, priority, output_col
    ).drop("address")


def attach_source(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Add ``source_name``, ``source_rank`` and ``matched_by``, matching the publisher by URL prefix, then domain."""
    matched = _with_prefix_rule(
        documents, parse_rules(config, "source_prefix"), "by_prefix", F.col("url"), 3
    )
    matched = _with_site_rule(
        matched, parse_rules(config, "source_domain"), "by_domain"
    )
    return matched.withColumns(
        {
            "source_name": F.coalesce("by_prefix.source_name", "by_domain.source_name"),
            "source_rank": F.coalesce("by_prefix.source_rank", "by_domain.source_rank"),
            "matched_by": F.when(F.isnotnull("by_prefix"), "prefix").when(
                F.isnotnull("by_domain"), "domain"
            ),
        }
    ).drop("by_prefix", "by_domain")


def category_by_inlink(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Return ``(doc_id, category)`` for each inlink from a listing page that has a rule."""
    inlinks = documents.select("doc_id", F.explode("inlinks").alias("inlink"))
    return inlinks.join(
        broadcast_if_small(parse_rules(config, "category_inlink")), "inlink"
    ).select("doc_id", "category")


def category_by_section(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Return each document's ``category`` and ``matched_site``, based on its section name on the source site."""
    sections = documents.select(
        "doc_id", "host", F.lower(strip("site_category")).alias("section")
    )
    matched = _with_site_rule(
        sections,
        parse_rules(config, "category_section"),
        "rule",
        fit=lambda rule: (rule["section"] == F.col("section")).cast("int"),
    )
    return matched.select(
        "doc_id", "rule.category", F.col("rule.site").alias("matched_site")
    )


def category_by_breadcrumbs(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Return each document's ``category`` and ``matched_depth`` from its longest matching breadcrumb prefix."""
    breadcrumbs = F.filter(
        F.transform("breadcrumbs", lambda crumb: F.lower(strip(crumb))),
        lambda crumb: crumb != "",
    )
    prefixes = let(
        breadcrumbs,
        lambda crumbs: F.transform(
            crumbs, lambda _, i: join_non_null(F.slice(crumbs, 1, i + 1), ",")
        ),
    )

    def match_depth(rule: Column) -> Column:
        return F.coalesce(
            F.array_position("beginnings", rule["crumbs"]).cast("int"), F.lit(0)
        )

    doc_prefixes = documents.select("doc_id", "host", prefixes.alias("beginnings"))
    matched = _with_site_rule(
        doc_prefixes, parse_rules(config, "category_crumbs"), "rule", fit=match_depth
    )
    return matched.select(
        "doc_id", "rule.category", match_depth(F.col("rule")).alias("matched_depth")
    )


def category_by_url(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Return each document's ``category`` from the longest ``matched_prefix`` of its URL, ignoring the scheme."""
    urls = documents.select("doc_id", "url")
    matched = _with_prefix_rule(
        urls, parse_rules(config, "category_url"), "rule", strip_scheme("url"), 1
    )
    return matched.select(
        "doc_id", "rule.category", F.col("rule.prefix").alias("matched_prefix")
    )


def category_by_keyword(documents: DataFrame, config: DataFrame) -> DataFrame:
    """Return ``(doc_id, category, requires)`` for the additional categories implied by a document's tags.

    A row applies only if the document has the ``requires`` category, which is not checked here.
    """
    expansion_rules = parse_rules(config, "category_expand").select(
        "keyword",
        F.col("category").alias("requires"),
        F.explode(
            F.array_remove(F.transform(F.split("additions", ","), strip), "")
        ).alias("category"),
    )
    keywords = documents.select(
        "doc_id", F.explode(F.array_distinct("tags")).alias("keyword")
    )
    return keywords.join(broadcast_if_small(expansion_rules), "keyword").select(
        "doc_id", "category", "requires"
    )
