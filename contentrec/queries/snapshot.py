"""A point-in-time snapshot, stored as a directory with one Parquet table per input."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from contentrec.functions.times import DAY, utc_midnight
from contentrec.session import run_concurrently
from contentrec.sources import files, schemas
from contentrec.sources.config import read_config, stop_words
from contentrec.sources.keyed import (
    KeyedTable,
    get_document_store,
    read_documents,
    url_ledger,
)
from contentrec.sources.scratch import new_scratch_path
from contentrec.sources.tables import read_table, spread

# The last complete day in the tables, and the as-of timestamp used by the queries.
LAST_DAY = date(2024, 1, 30)
AS_OF = utc_midnight(LAST_DAY + DAY)


@dataclass(frozen=True)
class Snapshot:
    """Provides access to snapshot tables and scratch paths for job output."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def paths(self, *tables: str) -> list[str]:
        """Return the paths of the given tables."""
        return [self.path(table) for table in tables]

    def read(self, table: str, schema: str) -> DataFrame:
        """Read a table with its declared schema."""
        return read_table(self.spark, self.path(table), schema)

    def documents(self) -> DataFrame:
        """Read the stored documents."""
        return read_documents(self.spark, self.path("doc_store"))

    def texts(self) -> DataFrame:
        """Read the stored documents, repartitioned across all cores for tokenisation."""
        return spread(self.documents(), "doc_id")

    def config(self) -> DataFrame:
        """Read the lines of the manually maintained config files."""
        return read_config(self.spark, self.path("config_lines"))

    def stop_words(self) -> list[str]:
        """Return the configured stop words."""
        return stop_words(self.config())

    def output(self, purpose: str) -> str:
        """Return a new scratch path for job output."""
        return new_scratch_path(self.spark, purpose)

    def crawl_delivery(self) -> str:
        """Return a path to the crawl records with a success marker, which the ingest job requires.

        Snapshot tables are always complete, so a table without a marker is rewritten to a new directory to add one.
        """
        crawl_path = self.path("crawl_records")
        try:
            files.get_completion_tag(self.spark, crawl_path)
        except files.IncompleteInput:
            crawl_path = self.output("delivery")
            self.read("crawl_records", schemas.CRAWL_RECORDS).write.parquet(crawl_path)
        return crawl_path

    def working_store(self) -> KeyedTable:
        """Create a writable document store seeded from the snapshot."""
        return get_document_store(self.spark, self.output("store")).start_from(
            self.path("doc_store")
        )

    def working_ledger(self) -> KeyedTable:
        """Create a writable URL ledger seeded from the snapshot."""
        return url_ledger(self.spark, self.output("ledger")).start_from(
            self.path("url_ledger")
        )

    def working_tables(self) -> list[KeyedTable]:
        """Create the writable store and ledger concurrently and return them in that order."""
        return run_concurrently(self.spark, self.working_store, self.working_ledger)
