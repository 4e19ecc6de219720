"""Directory listing and marker file utilities for any file system that Spark can read."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"

_EMPTY_FORMAT = "empty"
# Magic bytes of the supported binary input formats; anything else is treated as text.
_MAGIC_BYTES = {b"PAR1": "parquet", b"SEQ\x06": "sequence", b"": _EMPTY_FORMAT}

_MAX_OPEN_FILES = 16


class IncompleteInput(Exception):
    """Raised when an input is missing or was not completely written."""


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _get_file_status(spark: SparkSession, path: str):
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def has_content(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file or a non-empty directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.listStatusIterator(hadoop_path).hasNext()
    )


def size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes."""
    return _get_file_status(spark, path).getLen()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of a file or directory tree."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def get_modification_time_ms(spark: SparkSession, path: str) -> int:
    """Return the modification time of a file or directory in epoch milliseconds."""
    return _get_file_status(spark, path).getModificationTime()


def list_names_descending(
    spark: SparkSession, directory: str, pattern: str
) -> Iterator[str]:
    """Iterate over directory entry names matching a glob in descending order, fetching each name lazily."""
    file_system, glob = _resolve_path(spark, f"{directory}/{pattern}")
    entries = file_system.globStatus(glob) or ()
    return (
        entries[index].getPath().getName() for index in reversed(range(len(entries)))
    )


def list_dirs_containing(
    spark: SparkSession, directory: str, pattern: str, file_name: str
) -> list[str]:
    """List subdirectories that match a glob and contain ``file_name``, using a single listing call."""
    file_system, glob = _resolve_path(spark, f"{directory}/{pattern}/{file_name}")
    return [
        entry.getPath().getParent().toString()
        for entry in file_system.globStatus(glob) or ()
    ]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    file_system, target_path = _resolve_path(spark, path)
    if file_system.exists(target_path):
        raise FileExistsError(path)
    staging_path = target_path.suffix(".draft") if text else target_path
    stream = file_system.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if text and not file_system.rename(staging_path, target_path):
        raise OSError(f"could not create {path}")


def create_temp_dir(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a directory that is deleted on application exit, raising ``FileExistsError`` if it already exists.

    Returns a cleanup callback that deletes the directory immediately.
    """
    file_system, directory = _resolve_path(spark, path)
    if file_system.exists(directory):
        raise FileExistsError(path)
    file_system.mkdirs(directory)
    file_system.deleteOnExit(directory)

    def remove() -> None:
        file_system.delete(directory, True)
        file_system.cancelDeleteOnExit(directory)

    return remove


def get_completion_tag(spark: SparkSession, path: str) -> str:
    """Return a tag that changes whenever a file or directory is rewritten. Directories require a success marker."""
    is_file = exists(spark, path) and _get_file_status(spark, path).isFile()
    marker = path if is_file else f"{path}/{SUCCESS_MARKER}"
    if not exists(spark, marker):
        raise IncompleteInput(f"{path} has no {SUCCESS_MARKER} marker")
    return f"{path}@{get_modification_time_ms(spark, marker)}"


def as_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark readers treat every path as a pattern."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Recursively find the first non-empty, non-hidden file and return its path with the ``path`` prefix removed."""
    file_system, root = _resolve_path(spark, path)
    if not file_system.exists(root):
        raise IncompleteInput(f"there is nothing at {path}")
    prefix_length = len(file_system.makeQualified(root).toString())
    entries = file_system.listFiles(root, True)
    while entries.hasNext():
        entry = entries.next()
        relative_path = entry.getPath().toString()[prefix_length:]
        if entry.getLen() and "/_" not in relative_path and "/." not in relative_path:
            return relative_path
    return None


def is_partitioned(spark: SparkSession, path: str) -> bool:
    """Return whether the data is in Hive-style ``name=value`` partition directories directly under the path."""
    return bool(re.match("/[^/]*=[^/]*/", _find_first_data_file(spark, path) or ""))


def _detect_file_format(spark: SparkSession, path: str) -> str:
    """Detect ``parquet``, ``sequence``, ``text`` or ``empty`` from magic bytes. ``.parquet`` files are not opened."""
    if path.endswith(".parquet"):
        return "parquet"
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return _MAGIC_BYTES.get(bytes(stream.readNBytes(4)), "text")
    finally:
        stream.close()


def group_paths_by_format(spark: SparkSession, *paths: str) -> dict[str, list[str]]:
    """Recursively group non-empty files by format. If there is only one format, map it to the input paths instead."""
    try:
        files_df = spark.read.load(
            list(map(as_glob, paths)), "binaryFile", recursiveFileLookup=True
        )
    except AnalysisException as error:
        raise IncompleteInput(str(error)) from error
    # Fetch all paths in one JVM call, since a large table can have millions of files.
    joined_paths = spark._jvm.org.apache.hadoop.util.StringUtils.join(
        "\n", files_df._jdf.inputFiles()
    )
    paths_by_format = defaultdict(list)
    file_paths = sorted(map(unquote, filter(None, joined_paths.split("\n"))))
    with ThreadPoolExecutor(_MAX_OPEN_FILES) as pool:
        for file_path, file_format in zip(
            file_paths, pool.map(partial(_detect_file_format, spark), file_paths)
        ):
            paths_by_format[file_format].append(file_path)
    paths_by_format.pop(_EMPTY_FORMAT, None)
    return (
        dict(paths_by_format)
        if len(paths_by_format) > 1
        else dict.fromkeys(paths_by_format, list(paths))
    )


def file_format(spark: SparkSession, path: str) -> str:
    """Detect a table's file format, defaulting to Parquet if it is empty. Mixed formats raise ``ValueError``."""
    table_format, *other_formats = group_paths_by_format(spark, path) or ["parquet"]
    if other_formats:
        raise ValueError(
            f"{path} mixes files of the formats {', '.join(sorted([table_format, *other_formats]))}"
        )
    return table_format
