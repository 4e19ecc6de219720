"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import logging
import re
import sys
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from contentrec.functions.times import as_utc
from contentrec.operators.categories import ALL_HANDLERS
from contentrec.operators.checks import CheckFailed
from contentrec.plans import (
    aggregate,
    clicks,
    corpus,
    ingest,
    lookup,
    monitoring,
    related,
    search,
    serving,
    tagging,
    training,
)
from contentrec.session import start_session
from contentrec.sources.feeds import Decoder
from contentrec.sources.files import IncompleteInput
from contentrec.sources.versions import Version
from contentrec.streaming.crawl_check import check_crawl_hourly
from contentrec.streaming.documents import stream_documents
from contentrec.streaming.impressions import stream_label_impressions
from contentrec.streaming.tagging import tag_new_files

JOBS = (
    ingest.create_store,
    ingest.rebucket_store,
    ingest.load_rules,
    ingest.decode_records,
    ingest.filter_changed,
    ingest.assign_keys,
    ingest.convert_crawl,
    ingest.upsert_crawl,
    ingest.ingest_crawl,
    ingest.ingest_delivery,
    ingest.categorize_documents,
    ingest.reprocess_store,
    stream_documents,
    lookup.look_up,
    lookup.look_up_daily,
    tagging.tag_feed,
    tagging.tag_feed_hours,
    tag_new_files,
    tagging.train_section_classifiers,
    tagging.fit_section_weights,
    tagging.train_category_model,
    tagging.train_tag_model,
    corpus.annotate_documents,
    corpus.build_idf,
    corpus.build_forward_index,
    corpus.build_inverted_index,
    corpus.build_document_weights,
    corpus.export_corpus,
    corpus.embed_documents,
    corpus.learn_topics,
    corpus.infer_documents,
    corpus.relate_keywords,
    corpus.relate_keywords_by_topic,
    corpus.load_hot_lists,
    corpus.find_hot_topics,
    related.build_related_lists,
    search.build_search_index,
    search.search_articles,
    related.relate_fresh_documents,
    related.relate_by_topics,
    related.relate_by_embedding,
    related.cluster_stories,
    related.export_neighbor_lists,
    related.cluster_duplicates,
    related.merge_neighbor_results,
    aggregate.aggregate_corpus,
    serving.extract_documents,
    serving.extract_key_range,
    serving.export_tuples,
    serving.build_detail,
    serving.build_serving_tables,
    serving.refresh_serving_tables,
    serving.ingest_and_refresh,
    serving.build_freshness_index,
    serving.refresh_freshness_index,
    training.label_logs,
    stream_label_impressions,
    training.build_training_days,
    training.count_features,
    training.extend_dictionary,
    training.encode_sample_lines,
    training.split_samples,
    clicks.measure_click_model,
    clicks.train_click_model,
    clicks.logs_to_click_model,
    clicks.train_sparse_click_trees,
    monitoring.report_crawl,
    check_crawl_hourly,
    monitoring.monitor_freshness,
    monitoring.monitor_growth,
    monitoring.monitor_training_volume,
)

# Help text for parameters shared by many jobs.
_MEANINGS = {
    "store": "the document store; a job that only reads it also takes a Parquet table",
    "ledger": "the map from URL to store key and last content hash",
    "crawl": "crawl records, as Parquet, key/value text or SequenceFiles",
    "decoder": "module:function that turns a column of payload bytes into pages",
    "requests": "the requested URLs, as Parquet",
    "feed": "crawl or partner",
    "source": "the feed's files",
    "config": "a folder of hand-kept text files, or a Parquet table of their lines",
    "models": "a Parquet table of linear text models, or the output of a job that trains one",
    "handlers": f"category handlers in order, out of {', '.join(ALL_HANDLERS)}",
    "dumps": "the server's feature dumps, as Parquet",
    "sessions": "the log of exposures and clicks, as Parquet",
    "samples": "labelled sample lines, as Parquet or as text in day folders",
    "training": "the folder of the feature dictionary and the daily training data",
    "search_index": "the output of build-search-index",
    "full_build": "the output of the last full build",
    "output": "a folder of the job's own, to which every run adds a version",
    "as_of": "an ISO 8601 time, UTC unless it names a zone",
    "day": "yyyy-mm-dd",
    "max_age": "such as 180d or 3h; 0 means no limit",
}

_UNITS = {"s": "seconds", "m": "minutes", "h": "hours", "d": "days"}


def duration(text: str) -> timedelta:
    """Parse a duration such as ``180d``, ``3h``, ``10m`` or ``30s``. The default unit is seconds."""
    match = re.fullmatch(r"(\d+)([smhd]?)", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_UNITS[match[2] or "s"]: int(match[1])})


def timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


_READERS = {
    date: date.fromisoformat,
    datetime: timestamp,
    timedelta: duration,
    Decoder: resolve_name,
}


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    arg_type = parameter.annotation
    if arg_type not in _READERS and typing.get_args(arg_type):
        arg_type = typing.get_args(arg_type)[0]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        is_list = typing.get_origin(parameter.annotation) is Sequence
        kwargs = {
            "type": _READERS.get(arg_type, arg_type),
            "nargs": "*" if is_list else None,
        }
    help_text = _MEANINGS.get(parameter.name, "")
    if parameter.default is parameter.empty:
        kwargs |= {"required": True, "help": help_text}
    else:
        default_label = getattr(parameter.default, "__name__", "%(default)s")
        kwargs |= {
            "default": parameter.default,
            "help": f"{help_text} (default: {default_label})",
        }
    parser.add_argument("--" + parameter.name.replace("_", "-"), **kwargs)


def parse_args(argv: Sequence[str] | None = None) -> tuple[Callable, dict]:
    """Parse the command line and return the selected job and its keyword arguments."""
    parser = argparse.ArgumentParser(
        prog="contentrec", description="Run one offline job of the recommender."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
    options = vars(parser.parse_args(argv))
    return options.pop("job"), options


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job. Return exit status 1 if its input is rejected or a strict data quality check fails."""
    job, options = parse_args(argv)
    logging.basicConfig(
        level=logging.WARNING, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("contentrec").setLevel(logging.INFO)
    try:
        result = job(start_session(f"contentrec {job.__name__}"), **options)
    except (CheckFailed, IncompleteInput, serving.TooFewDocuments) as error:
        print(error, file=sys.stderr)
        return 1
    if isinstance(result, Version):
        print(f"published {result.folder}")
    elif isinstance(result, DataFrame):
        result.show(100, truncate=40)
    return 0
