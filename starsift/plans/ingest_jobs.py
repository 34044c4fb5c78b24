"""Named ingest and data-quality jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.quality import archive_quality
from starsift.session import job_dir
from starsift.sources.tables import read_table
from starsift.streaming import ingest as I


def archive_hourly_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw hourly lines, quarantine broken ones and merge events into an archive.

    The archive and quarantine tables live in this job's folder; a rerun on
    the same lines adds nothing.
    """
    out = job_dir(spark, "archive_hourly_ingest", data_dir)
    lines = read_table(spark, data_dir, "archive_lines")
    return I.ingest_lines(spark, lines, os.path.join(out, "archive"), os.path.join(out, "quarantine"))


def ingest_line_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw hourly file: lines, valid, repeated and broken lines by first failing check."""
    return I.line_audit(I.parse_lines(read_table(spark, data_dir, "archive_lines")))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive day shard: rows, repeats, late events, missing and malformed fields."""
    return archive_quality(read_table(spark, data_dir, "archive_events"))
