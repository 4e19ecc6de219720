"""Readers for text file lines and key/value SequenceFile records, numbered in file order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contentrec.sources import files
from contentrec.sources.scratch import materialize_lookup

# Schema of Spark's binaryFile source. Files are not opened unless the content column is selected.
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _read_text_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    lines = spark.read.text(
        list(map(files.as_glob, paths)), recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("raw_line"),
    )
    # Go through an RDD to pin the input splits. Otherwise each query recomputes them from the available cores.
    return DataFrame(
        spark._jsparkSession.createDataFrame(lines._jdf.rdd(), lines._jdf.schema()),
        spark,
    )


def _read_sequence_file_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read SequenceFiles as an RDD, as Spark requires, and convert it in the JVM to avoid Python serialization."""
    jvm = spark._jvm
    patterns = list(map(files.as_glob, paths))
    hadoop = jvm.org.apache.hadoop
    encoders = jvm.org.apache.spark.sql.Encoders
    job_conf = hadoop.mapred.JobConf(spark._jsc.hadoopConfiguration())
    job_conf.set(
        "mapreduce.input.fileinputformat.inputdir",
        ",".join(map(hadoop.util.StringUtils.escapeString, patterns)),
    )
    job_conf.setBoolean("mapreduce.input.fileinputformat.input.dir.recursive", True)
    text_class = hadoop.io.Text().getClass()
    records = spark._jsc.hadoopRDD(
        job_conf,
        hadoop.mapred.SequenceFileAsTextInputFormat().getClass(),
        text_class,
        text_class,
    )
    pairs = spark._jsparkSession.createDataset(
        records.rdd(),
        encoders.tuple(encoders.bean(text_class), encoders.bean(text_class)),
    )
    key, value = (
        F.substring(f"{field}.bytes", 1, F.col(f"{field}.length")).cast("string")
        for field in ("_1", "_2")
    )
    lines = DataFrame(pairs.toDF(), spark).select(
        F.input_file_name().alias("path"),
        F.input_file_block_start().alias("block"),
        F.monotonically_increasing_id().alias("position"),
        F.concat_ws("\t", key, value).alias("raw_line"),
    )
    file_listing = spark.read.load(
        patterns, "binaryFile", BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    modification_times = file_listing.select(
        "path", F.col("modificationTime").alias("modified_at")
    )
    return lines.join(materialize_lookup(modification_times), "path", "left")


def read_lines(
    spark: SparkSession,
    file_format: str,
    paths: Sequence[str],
    global_numbering: bool = False,
) -> DataFrame:
    """Recursively read ``text`` or ``sequence`` files as ``(path, modified_at, line_no, raw_line)`` rows.

    ``line_no`` starts at 1 in each file or, with ``global_numbering``, continues across files in path order.
    It is independent of Spark's input splits: a first pass counts the lines in each split, and the lines
    themselves are neither copied nor shuffled. A SequenceFile record is read as its tab-separated key and value.
    """
    lines = {"sequence": _read_sequence_file_lines, "text": _read_text_lines}[
        file_format
    ](spark, paths)
    splits = lines.groupBy("path", "block").agg(
        F.max("position").alias("last"), F.count("*").alias("length")
    )
    window = (
        Window.orderBy("path", "block")
        if global_numbering
        else Window.partitionBy("path").orderBy("block")
    )
    offsets = splits.select(
        "path", "block", (F.sum("length").over(window) - F.col("last")).alias("shift")
    )
    line_no = (F.col("shift") + F.col("position")).alias("line_no")
    return lines.join(materialize_lookup(offsets), ["path", "block"]).select(
        "path", "modified_at", line_no, "raw_line"
    )
