"""Declared-schema readers for the input tables.

Each table is one Parquet dataset (a file or a folder). Schemas come from
:mod:`starsift.schemas`; nothing is inferred.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    single = os.path.join(data_dir, f"{name}.parquet")
    if data_dir.startswith(("file:", "hdfs:", "s3a:", "gs:", "abfs:")) or os.path.exists(single):
        return single
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def scan_archive(
    spark: SparkSession, path: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Archive rows whose day shard lies in ``[start, end]`` (both inclusive).

    The range is a literal filter on ``day`` so it reaches the scan: on a
    day-partitioned archive it prunes partitions, on files it skips row groups.
    """
    df = spark.read.schema(schemas.ARCHIVE_EVENTS).parquet(path)
    if start is not None:
        df = df.where(F.col("day") >= F.lit(start))
    if end is not None:
        df = df.where(F.col("day") <= F.lit(end))
    return df


def archive_in_range(
    spark: SparkSession, data_dir: str, start: dt.date | None, end: dt.date | None
) -> DataFrame:
    return scan_archive(spark, table_path(data_dir, "archive_events"), start, end)


def targets_frame(spark: SparkSession, targets) -> DataFrame:
    """A scan-target table from :class:`~starsift.config.ScanTarget` values."""
    rows = [(t.repo, t.start_day, t.end_day) for t in targets]
    return spark.createDataFrame(rows, schemas.SCAN_TARGETS)


def target_bounds(targets: DataFrame) -> tuple[dt.date | None, dt.date | None]:
    """Earliest start and latest end over a scan-target table.

    The target list is a small configuration table; only its two bounds reach
    the driver, so the archive scan can be pruned with literal filters.
    """
    row = targets.agg(F.min("start_day").alias("lo"), F.max("end_day").alias("hi")).first()
    return (row["lo"], row["hi"]) if row is not None else (None, None)
