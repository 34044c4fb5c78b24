"""Where jobs keep their tables, taken from the session's settings."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their tables there so that every executor can read them. A
    session running in local mode with no such setting gets a new folder of
    its own; on a cluster the setting is required, since a machine-local
    folder would not be shared.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="starsift-"))
        return sc.getCheckpointDir()
    raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder shared by the cluster")


def job_dir(spark: SparkSession, job: str, *inputs: object) -> str:
    """A stable output folder for ``job`` run on ``inputs`` (paths and parameters).

    The same job on the same inputs reuses its folder, so a rerun replaces its
    tables instead of adding new ones.
    """
    digest = hashlib.sha1(repr(inputs).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "starsift", job, digest)


def scratch_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` (stream checkpoints, landed files)."""
    return os.path.join(checkpoint_root(spark), "starsift", job, "run-" + uuid.uuid4().hex[:12])


def materialize(df):
    """Compute ``df`` once and continue from the stored rows.

    The rows are written as Parquet to a new folder under the session's
    checkpoint directory and read back: one pass over the plan (a reliable RDD
    checkpoint would compute it twice), columnar storage for the later stages,
    and lineage cut so a lost executor recomputes only from the stored rows.
    Shuffle files of the plan go as soon as the rows are stored. The folder stays
    until ``discard`` or ``discard_all`` removes it.
    """
    spark = df.sparkSession
    path = os.path.join(checkpoint_root(spark), "starsift", "work", uuid.uuid4().hex)
    _stored.append(path)
    before = spark.conf.get(_CLEAN_UP)
    spark.conf.set(_CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEAN_UP, before)
    out = spark.read.schema(df.schema).parquet(path)
    out._stored_at = path
    return out


def renamed(df, names: dict[str, str]):
    """A DataFrame that ``materialize`` returned, under other column names; ``discard`` still knows it."""
    out = df.withColumnsRenamed(names)
    out._stored_at = df._stored_at
    return out


#: Whether Spark removes a query's shuffle files when it ends, not when the driver next collects garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders that ``materialize`` made in this process and that still exist.
_stored: list[str] = []


def _delete(spark: SparkSession, path: str) -> None:
    _stored.remove(path)
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def discard(*frames) -> None:
    """Remove the stored rows behind DataFrames that ``materialize`` returned.

    Call it once nothing that is still to be computed reads them.
    """
    for df in frames:
        if getattr(df, "_stored_at", None) in _stored:
            _delete(df.sparkSession, df._stored_at)


def discard_all(spark: SparkSession) -> int:
    """Remove every intermediate this process has stored; returns how many.

    For long-lived sessions: call it when the results of the jobs so far have
    been written, since a result that is still lazy reads these rows.
    """
    n = len(_stored)
    for path in list(_stored):
        _delete(spark, path)
    return n
