"""New raw event files taken into an archive that stays as it is.

Events are appended to a table of *additions* beside the archive, by day shard. An
event that several files hold counts once, in the shard of its earliest file. Files
may arrive in any order: a copy from an earlier file is appended too, and readers
take the earliest one. So nothing stored is ever rewritten, a file taken in twice
adds nothing, and batches and streams end with the same archive.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starsift.operators.merge import read_if_exists
from starsift.schemas import ARCHIVE_COLUMNS
from starsift.session import discard, materialize
from starsift.sources.event_files import read_event_files, stored_lines, stream_event_files
from starsift.streaming.ingest import merge_quarantine, parse_lines, quarantined

#: Where an event came from; the smallest of an event's copies counts.
ARRIVAL = ["file_hour", "line_no"]
ADDED_COLUMNS = [*ARCHIVE_COLUMNS, *ARRIVAL]


def earliest_copies(events: DataFrame) -> DataFrame:
    """One row for each event id: the copy from the earliest file, and its first line there."""
    rest = [c for c in ADDED_COLUMNS if c not in ("event_id", *ARRIVAL)]
    best = events.groupBy("event_id").agg(F.min(F.struct(*ARRIVAL, *rest)).alias("r"))
    return best.select("event_id", "r.*").select(*ADDED_COLUMNS)


def _additions(out_dir: str) -> str:
    return os.path.join(out_dir, "additions")


def added_events(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Every event taken in at ``out_dir``, once, in the archive's columns; None before the first intake."""
    stored = read_if_exists(spark, _additions(out_dir))
    return None if stored is None else earliest_copies(stored).select(*ARCHIVE_COLUMNS)


def take_in_lines(lines: DataFrame, archive: DataFrame, out_dir: str) -> None:
    """Append the lines' events that neither ``archive`` nor an earlier intake holds.

    Broken lines go to ``quarantine`` in ``out_dir`` with file, line number and
    reason. Of the archive, only ids in the range of the new ones are read.
    """
    spark = lines.sparkSession
    parsed = materialize(parse_lines(lines))
    merge_quarantine(spark, quarantined(parsed), os.path.join(out_dir, "quarantine"))
    valid = parsed.where(F.col("reason").isNull()).withColumn("day", F.col("file_day"))
    events = materialize(earliest_copies(valid.select(*ADDED_COLUMNS)))
    low, high = events.agg(F.min("event_id"), F.max("event_id")).first()
    if low is not None:
        within = F.col("event_id").between(low, high)
        new = events.join(archive.where(within).select("event_id"), "event_id", "left_anti")
        stored = read_if_exists(spark, _additions(out_dir))
        if stored is not None:
            known = stored.where(within).groupBy("event_id").agg(F.min(F.struct(*ARRIVAL)).alias("known"))
            new = new.join(known, "event_id", "left").where(F.col("known").isNull() | (F.struct(*ARRIVAL) < F.col("known")))
        added = materialize(new.select(*ADDED_COLUMNS))
        added.write.mode("append").partitionBy("day").parquet(_additions(out_dir))
        discard(added)
    discard(parsed, events)


def take_in_files(spark: SparkSession, files: str, archive: DataFrame, out_dir: str) -> None:
    """Take in every event file at ``files`` in one batch."""
    lines = read_event_files(spark, files)
    take_in_lines(lines, archive, out_dir)
    discard(lines)


def intake_stream(
    spark: SparkSession, files: str, archive: DataFrame, out_dir: str, available_now: bool = True, files_per_batch: int = 24
) -> StreamingQuery:
    """Take in event files as they land at ``files``; restarts go on where the last run stopped."""

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = stored_lines(batch)
        take_in_lines(lines, archive, out_dir)
        discard(lines)

    writer = stream_event_files(spark, files, files_per_batch).writeStream.foreachBatch(apply)
    writer = writer.option("checkpointLocation", os.path.join(out_dir, "progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
