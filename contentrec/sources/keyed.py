"""Tables with a unique key that support lookups and upserts: the document store and the URL ledger.

Each table is stored as Parquet, bucketed and sorted by key with Spark's native bucketing, in one directory per bucket.
An upsert publishes a version containing the rewritten buckets and records which version holds each of the others::

    store/v00000001/rows/bucket=0/  bucket=1/  bucket=2/
    store/v00000002/rows/bucket=1/

A batch therefore reads and writes only the buckets for its keys. Regardless of size, only the batch is shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contentrec.sources import files, schemas
from contentrec.sources.scratch import catalog_name, materialize_lookup
from contentrec.sources.tables import create_empty_df, read_table
from contentrec.sources.versions import (
    Version,
    get_latest_version,
    publishing,
    list_version_names,
)

BUCKET_BYTES = 128 * 2**20

_MAX_GROWTH = 4


@dataclass(frozen=True)
class KeyedTable:
    """A bucketed table with one row per key. A plain Parquet table at ``location`` is also supported, read-only.

    Rows are bucketed by the first ``key`` column into at least ``min_buckets`` buckets. The table is rebucketed
    when its buckets grow to several times their target size.
    """

    spark: SparkSession
    location: str
    schema: str
    key: tuple[str, ...]
    min_buckets: int = 16

    def start_from(self, source_path: str) -> "KeyedTable":
        """Bootstrap this table from a plain Parquet table, leaving the source unchanged."""
        if self._is_plain() or self.notes():
            raise FileExistsError(f"{self.location} already holds a table")
        source_df = read_table(self.spark, files.as_glob(source_path), self.schema)
        self._publish_whole(source_df, self._buckets_for(source_path))
        return self

    def rebucket(self, num_buckets: int | None = None) -> None:
        """Rewrite the table into ``num_buckets`` buckets, defaulting to a count based on its current size."""
        self._publish_whole(
            self.read(), num_buckets or self._buckets_for(*self._folders())
        )

    def notes(self) -> dict:
        """Return the metadata of the latest published version."""
        version = get_latest_version(self.spark, self.location)
        return version.notes if version else {}

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later updates."""
        paths = [self.location] if self._is_plain() else self._folders()
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(files.as_glob, paths))

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return the current rows for the keys in ``lookup_df``, reading only their buckets and not shuffling them."""
        keys = materialize_lookup(
            lookup_df.select(*self.key).dropna().distinct().to(self._key_schema())
        )
        bucket_versions = self._homes()
        stored_df = (
            self.read()
            if self._is_plain()
            else self._bucketed(
                bucket_versions, self._buckets_of(keys, len(bucket_versions))
            )
        )
        return stored_df.join(keys, list(self.key), "left_semi")

    def upsert(self, rows: DataFrame, **metadata) -> DataFrame:
        """Atomically upsert rows, which must be unique by key. Return them as written, including extra columns."""
        with self._publishing(metadata) as version:
            written_df = version.write("changes", rows)
            bucket_versions = self.notes().get("homes") or [None] * self._buckets_for(
                version.path("changes")
            )
            changes = written_df.to(StructType.fromDDL(self.schema))
            affected_buckets = self._buckets_of(changes, len(bucket_versions))
            repartitioned_df = changes.repartition(len(bucket_versions), self.key[0])
            # A bucketed join lets a single task read and write each bucket, which avoids accumulating small files.
            upsert_keys = repartitioned_df.select(*self.key).hint("shuffle_hash")
            unchanged_df = self._bucketed(bucket_versions, affected_buckets).join(
                upsert_keys, list(self.key), "left_anti"
            )
            version.notes["homes"] = (
                self._write(
                    version, unchanged_df.unionByName(repartitioned_df), bucket_versions
                )
                if affected_buckets
                else bucket_versions
            )
        # Measuring every bucket is slow, so only do it when the rewritten buckets are oversized.
        if affected_buckets and files.get_total_bytes(
            self.spark, version.path("rows")
        ) > _MAX_GROWTH * BUCKET_BYTES * len(affected_buckets):
            if (required_buckets := self._buckets_for(*self._folders())) >= 2 * len(
                bucket_versions
            ):
                self.rebucket(required_buckets)
        return written_df

    def _is_plain(self) -> bool:
        return not any(
            list_version_names(self.spark, self.location)
        ) and files.has_content(self.spark, self.location)

    def _publishing(self, metadata: dict) -> AbstractContextManager[Version]:
        if self._is_plain():
            raise ValueError(
                f"{self.location} is a plain table; start a keyed table from it elsewhere"
            )
        return publishing(self.spark, self.location, **metadata)

    def _key_schema(self) -> StructType:
        return StructType([StructType.fromDDL(self.schema)[name] for name in self.key])

    def _homes(self) -> list[str | None]:
        """Return the name of the version that holds each bucket, or ``None`` for an empty bucket."""
        return self.notes().get("homes", [None] * self.min_buckets)

    def _folders(self) -> list[str]:
        return [
            f"{self.location}/{version_name}/rows/bucket={bucket}"
            for bucket, version_name in enumerate(self._homes())
            if version_name
        ]

    def _bucket(self, num_buckets: int) -> Column:
        """Return an expression for the bucket id that Spark assigns to a row."""
        return F.pmod(F.hash(self.key[0]), F.lit(num_buckets))

    def _buckets_of(self, rows: DataFrame, num_buckets: int) -> list[int]:
        return rows.agg(F.collect_set(self._bucket(num_buckets))).first()[0]

    def _bucketed(
        self, bucket_versions: list[str | None], buckets: Iterable[int]
    ) -> DataFrame:
        """Read the given buckets through the catalog so that the planner can use their bucketing."""
        buckets_by_version = defaultdict(list)
        for bucket in sorted(buckets):
            buckets_by_version[bucket_versions[bucket]].append(str(bucket))
        patterns = ",".join(
            f"{version_name}/rows/bucket={{{','.join(bucket_ids)}}}"
            for version_name, bucket_ids in buckets_by_version.items()
            if version_name
        )
        if not patterns:
            return create_empty_df(self.spark, self.schema)
        path = f"{files.as_glob(files.qualify_path(self.spark, self.location))}/{{{patterns}}}"
        escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
        bucket_spec = f"CLUSTERED BY ({self.key[0]}) SORTED BY ({', '.join(self.key)}) INTO {len(bucket_versions)} BUCKETS"
        with catalog_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({self.schema}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
            )
            return self.spark.table(name)

    def _write(
        self, version: Version, rows: DataFrame, bucket_versions: list[str | None]
    ) -> list[str | None]:
        """Write complete buckets to a version and return the updated bucket-to-version mapping."""
        writer = rows.withColumn(
            "bucket", self._bucket(len(bucket_versions))
        ).write.partitionBy("bucket")
        with catalog_name(self.spark) as name:
            path = files.qualify_path(self.spark, version.path("rows"))
            writer.bucketBy(len(bucket_versions), self.key[0]).sortBy(
                *self.key
            ).saveAsTable(name, "parquet", path=path)
        written_dirs = set(
            files.list_names_descending(self.spark, version.path("rows"), "bucket=*")
        )
        return [
            version.name if f"bucket={bucket}" in written_dirs else previous_version
            for bucket, previous_version in enumerate(bucket_versions)
        ]

    def _buckets_for(self, *paths: str) -> int:
        required_buckets = math.ceil(
            sum(files.get_total_bytes(self.spark, path) for path in paths)
            / BUCKET_BYTES
        )
        return min(
            max(required_buckets, self.min_buckets),
            int(self.spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
        )

    def _publish_whole(self, rows: DataFrame, num_buckets: int) -> None:
        with self._publishing(self.notes()) as version:
            version.notes["homes"] = self._write(
                version,
                rows.repartition(num_buckets, self.key[0]),
                [None] * num_buckets,
            )


def get_document_store(spark: SparkSession, location: str) -> KeyedTable:
    """Return the document store, keyed by ``doc_id``."""
    return KeyedTable(spark, location, schemas.DOC_STORE, ("doc_id",))


def url_ledger(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table that maps each known URL to its ``doc_id`` and the hash of its last processed payload."""
    return KeyedTable(spark, location, schemas.URL_LEDGER, ("url",))


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read documents from a document store or a plain Parquet table with the same schema."""
    if not files.exists(spark, location):
        raise files.IncompleteInput(f"there is no document store at {location}")
    return get_document_store(spark, location).read()
