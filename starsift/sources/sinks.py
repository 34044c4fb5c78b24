"""Table sinks: result tables, queryable views and the report export."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


#: Versions that this process has written, oldest first, for each table.
_written: dict[str, list[str]] = {}
_COMPLETE = "_COMPLETE"


def _versions(spark: SparkSession, path: str) -> tuple[list[str], int]:
    """The complete versions of the table at ``path``, oldest first, and the next version's number."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return [], 1
    names = sorted(n for n in (f.getPath().getName() for f in fs.listStatus(folder)) if n.startswith("version-"))
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    done = [os.path.join(path, n) for n in names if fs.exists(marker(os.path.join(path, n, _COMPLETE)))]
    return done, int(names[-1].removeprefix("version-")) + 1 if names else 1


def current_table(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest complete version of a table that ``replace_table`` keeps, or None if there is none."""
    done, _ = _versions(spark, path)
    if not done:
        return None
    return (spark.read.schema(schema) if schema is not None else spark.read).parquet(done[-1])


def _next_version(spark: SparkSession, path: str) -> str:
    return os.path.join(path, f"version-{_versions(spark, path)[1]:09d}")


def _put_in_force(spark: SparkSession, path: str, version: str) -> None:
    """Mark ``version`` complete, and remove all but the last two that this process wrote."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(version).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.create(new_path(os.path.join(version, _COMPLETE))).close()
    mine = _written.setdefault(path, [])
    mine.append(version)
    while len(mine) > 2:
        fs.delete(new_path(mine.pop(0)), True)


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as the next version of the table at ``path`` and read it back.

    ``df`` may read the current version. Each version has a folder of its own and
    counts only once its marker file is there, so a write that stops halfway
    leaves the version before it in force. The last two versions stay, for jobs
    that still read the older one; of earlier ones, those that this process wrote
    are removed. A table takes one writer at a time.
    """
    spark = df.sparkSession
    version = _next_version(spark, path)
    (df.write.partitionBy(*partition_by) if partition_by else df.write).parquet(version)
    _put_in_force(spark, path, version)
    return spark.read.schema(df.schema).parquet(version)


class TableSet:
    """The tables of one run, which come into force together.

    A run writes each of its tables to a new version of the set at ``path``. Until
    ``complete`` is called, readers get the version before it in full, also if the
    run stops between two tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path, _next_version(spark, path)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Store a table of the set and read it back, so that later ones start from it."""
        folder = os.path.join(self.version, name)
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def complete(self) -> None:
        _put_in_force(self.spark, self.path, self.version)


def table_of_set(spark: SparkSession, path: str, name: str) -> DataFrame | None:
    """A table of the newest complete set at ``path``, or None if there is no set."""
    done, _ = _versions(spark, path)
    return spark.read.parquet(os.path.join(done[-1], name)) if done else None


def register_views(views: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Make relations queryable by name in the session (temporary views)."""
    names = []
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
        names.append(prefix + name)
    return names


def export_report(history: DataFrame, out_dir: str) -> str:
    """Save a report table as CSV with a header row; returns its folder.

    A report has one row per day, so it is written as a single file.
    """
    history.coalesce(1).write.mode("overwrite").option("header", True).csv(out_dir)
    return out_dir


def read_report(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read an exported report back with its declared schema."""
    return spark.read.schema(schema).option("header", True).csv(path)
