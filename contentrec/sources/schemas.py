"""Explicit schemas for all inputs. Schemas are never inferred from files."""

CRAWL_RECORDS = "record_id bigint, url string, fetched_at timestamp, arrived_at timestamp, payload string"

CRAWL_PAYLOAD = """
    global_id string, lang string, title string, site_category string, published bigint,
    paragraphs array<string>, inlinks array<string>, breadcrumbs array<string>, tags array<string>
"""

CRAWL_REQUESTS = "url string, submitted_at timestamp"

PARTNER_ARTICLES = "line_id bigint, arrived_at timestamp, raw_line string"

SIGNALS = ("view_count", "like_count", "comment_count", "share_count")

# The last four columns are added by the ingest jobs and are null in documents from other writers.
DOC_STORE = """
    doc_id string, url string, host string, lang string, title string, body string,
    published_at timestamp, created_at timestamp, updated_at timestamp,
    inlinks array<string>, site_category string, breadcrumbs array<string>,
    categories array<string>, tags array<string>,
    signals struct<view_count: bigint, like_count: bigint, comment_count: bigint, share_count: bigint>,
    record_id bigint, source_name string, source_rank bigint, terms array<string>
"""

URL_LEDGER = "url string, doc_id string, content_hash string"

CLASSIFIER_OUTPUTS = """
    call_id bigint, article_id string, title string, category_output string, tag_output string
"""

NEIGHBOR_LINES = "line_id bigint, raw_line string"

FEATURE_DUMPS = """
    dump_id bigint, user_id bigint, request_id string, item_id bigint, ts timestamp, dt date,
    score double, item_ts timestamp, features array<struct<feature_name: string, feature_value: double>>
"""

SESSION_LOGS = "user_id bigint, request_id string, item_id bigint, ts timestamp, dt date, clicked boolean"

SAMPLE_LINES = "sample_id bigint, dt date, raw_line string"

CONFIG_LINES = "file_name string, line_no bigint, raw_line string"

MODEL_WEIGHTS = "model_name string, class_label string, term string, weight double"

EMBEDDINGS = "vec_id bigint, embedding array<float>"

PAGES = "page_id bigint, url string, html string"
