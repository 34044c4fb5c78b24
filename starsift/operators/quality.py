"""Data-quality report over the archive's day shards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.functions.columns import json_value, utc_date


def is_json_object(text: str | F.Column) -> F.Column:
    """True when the text is exactly one JSON object (surrounding spaces allowed)."""
    return F.coalesce(F.schema_of_variant(json_value(text)).startswith("OBJECT"), F.lit(False))


def archive_quality(archive: DataFrame, bot_suffix: str = "[bot]") -> DataFrame:
    """Per day shard: rows, repeated events, late events and missing or malformed fields.

    ``repeated`` counts rows whose event id appeared earlier in the archive (by
    day); each event's first copy is not counted. It is the shard's rows minus
    the events first seen in that shard, so two partial aggregations suffice:
    no sort, window or join over whole rows.
    """
    payload = F.col("payload")
    per_day = archive.groupBy("day").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_if(utc_date("created_at") < F.col("day")).cast("long").alias("late"),
        F.count_if(F.col("actor_login").isNull()).cast("long").alias("null_login"),
        F.count_if(F.col("repo_name").isNull()).cast("long").alias("null_repo"),
        F.count_if(payload.isNull()).cast("long").alias("null_payload"),
        F.count_if(payload.isNotNull() & ~is_json_object(payload)).cast("long").alias("bad_payload"),
        F.count_if(F.coalesce(F.col("actor_login").endswith(F.lit(bot_suffix)), F.lit(False)))
        .cast("long")
        .alias("bots"),
    )
    firsts = (
        archive.groupBy("event_id")
        .agg(F.min("day").alias("day"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("firsts"))
    )
    j = per_day.join(firsts, "day", "left")
    return j.select(
        "day",
        "rows",
        (F.col("rows") - F.coalesce(F.col("firsts"), F.lit(0))).cast("long").alias("repeated"),
        "late",
        "null_login",
        "null_repo",
        "null_payload",
        "bad_payload",
        "bots",
    )
