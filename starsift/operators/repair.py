"""The archive put right: each event once, in the shard of the day it happened."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import utc_date
from starsift.schemas import ARCHIVE_COLUMNS


def repair_archive(archive: DataFrame) -> DataFrame:
    """One row for each event id, with ``day`` set to the UTC date of ``created_at``.

    If an id occurs in several shards, the earliest one's row counts. Repeats are
    few, so only their rows are grouped: the ids alone are counted first, and
    events that occur once pass as they are.
    """
    repeated = archive.groupBy("event_id").agg(F.count("*").alias("n")).where("n > 1").select("event_id")
    once = archive.join(repeated, "event_id", "left_anti").select(*ARCHIVE_COLUMNS)
    rest = [c for c in ARCHIVE_COLUMNS if c not in ("event_id", "day")]
    copies = archive.join(repeated, "event_id", "left_semi")
    first = copies.groupBy("event_id").agg(F.min(F.struct("day", *rest)).alias("r")).select("event_id", "r.*")
    return once.unionByName(first).withColumn("day", utc_date("created_at"))
