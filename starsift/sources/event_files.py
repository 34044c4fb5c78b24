"""Hourly event files as they are published: text, one JSON record a line, usually gzipped.

Works for a batch and for a stream, with the same rows. Lines are numbered from
the place where Spark read them, so no line is moved to be numbered: a file may be
one gzip stream or be cut into blocks that are read by different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.session import discard, materialize

LINE = "value string"


def _placed(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_name").alias("source_file"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line")
    )


def stored_lines(placed: DataFrame) -> DataFrame:
    """(source_file, line_no, line), stored, of lines that come with their file and block.

    Lines of a block are read in order by one task, so a running number keeps their
    order; a block's first line number is the count of lines in the blocks before it.
    """
    rows = materialize(placed.withColumn("at", F.monotonically_increasing_id()))
    blocks = rows.groupBy("source_file", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("source_file", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = rows.join(starts, ["source_file", "block"])
    lines = materialize(numbered.select("source_file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line"))
    discard(rows)
    return lines


def read_event_files(spark: SparkSession, path: str) -> DataFrame:
    """The numbered lines of every file at ``path``, for :func:`starsift.streaming.ingest.parse_lines`."""
    return stored_lines(_placed(spark.read.schema(LINE).option("lineSep", "\n").text(path)))


def stream_event_files(spark: SparkSession, path: str, files_per_batch: int) -> DataFrame:
    """Lines of files as they land at ``path``; number each batch with :func:`stored_lines`."""
    text = spark.readStream.schema(LINE).option("lineSep", "\n").option("maxFilesPerTrigger", files_per_batch).text(path)
    return _placed(text)
