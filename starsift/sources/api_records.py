"""Star and profile records as an API returned them: one JSON record a line.

A star record holds ``repo``, ``user.login`` and ``starred_at``. A profile record
holds ``login``, ``fetched_at`` and ``raw_data``, the answer's own JSON text, from
which every typed column is taken. Records are read with declared schemas; the
fields of an answer are checked one by one, so that a number where text belongs is
never read as text. Each invalid record keeps the first check that it failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.functions.columns import json_value
from starsift.schemas import PROFILE_COLUMNS, USER_PROFILES

#: Where Spark keeps the text of a line that doesn't fit the schema.
BROKEN = "_corrupt_record"
STAR_RECORD = f"repo string, user struct<login: string>, starred_at timestamp, {BROKEN} string"
PROFILE_RECORD = f"login string, fetched_at timestamp, raw_data string, {BROKEN} string"

TIMES = ["created_at", "updated_at"]
TEXTS = ["bio", "blog", "email"]
COUNTS = ["followers", "following", "public_gists", "public_repos"]
FLAGS = ["hireable"]
TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def read_star_records(spark: SparkSession, path: str) -> DataFrame:
    """(repo, user_login, starred_at, record, reason); ``reason`` is null for valid records."""
    rows = spark.read.schema(STAR_RECORD).json(path)
    reason = F.when(F.col(BROKEN).isNotNull(), "broken_record")
    for name, column in {"no_repo": "repo", "no_login": "user.login", "no_time": "starred_at"}.items():
        reason = reason.when(F.col(column).isNull(), name)
    record = F.coalesce(BROKEN, F.to_json(F.struct("repo", "user", "starred_at")))
    return rows.select("repo", F.col("user.login").alias("user_login"), "starred_at", record.alias("record"), reason.alias("reason"))


def read_profile_records(spark: SparkSession, path: str) -> DataFrame:
    """Profile records with their typed columns, see :func:`parse_profiles`."""
    return parse_profiles(spark.read.schema(PROFILE_RECORD).json(path))


def parse_profiles(records: DataFrame) -> DataFrame:
    """The columns of ``user_profiles`` taken from ``raw_data``, with ``record`` and ``reason``.

    Valid: ``raw_data`` is exactly one JSON object; both times are text in the form
    ``YYYY-MM-DDTHH:MM:SSZ``; bio, blog and email are text, the four counts whole
    numbers that fit a long, and hireable is true or false. Apart from the times,
    each may be null or absent, which gives null; ``''`` stays ``''``. Other fields
    aren't checked.
    """
    parsed = records.withColumn("_v", json_value("raw_data"))
    v = F.col("_v")

    def kind(name: str) -> Column:
        """The JSON type of a field; VOID when it is null or absent."""
        return F.coalesce(F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant")), F.lit("VOID"))

    def value(name: str, data_type: str) -> Column:
        return F.try_variant_get(v, f"$.{name}", data_type)

    def time(name: str) -> Column:
        text = F.when(kind(name) == "STRING", value(name, "string"))
        return F.when(text.rlike(TIME_PATTERN), F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")))

    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    broken = F.col(BROKEN).isNotNull() if BROKEN in records.columns else F.lit(False)
    reason = F.when(broken, "broken_record").when(F.col("login").isNull(), "no_login").when(F.col("fetched_at").isNull(), "no_fetch_time")
    reason = reason.when(~is_object, "not_an_object")
    for name in TIMES:
        reason = reason.when(time(name).isNull(), f"bad_{name}")
    for names, allowed in ((TEXTS, "STRING"), (COUNTS, "BIGINT"), (FLAGS, "BOOLEAN")):
        for name in names:
            reason = reason.when(~kind(name).isin(allowed, "VOID"), f"bad_{name}")

    own = {"login", "fetched_at", "raw_data"}
    typed = []
    for name in PROFILE_COLUMNS:
        data_type = USER_PROFILES[name].dataType.simpleString()
        typed.append(F.col(name) if name in own else (time(name) if name in TIMES else value(name, data_type)).alias(name))
    record = F.coalesce(BROKEN, "raw_data") if BROKEN in records.columns else F.col("raw_data")
    return parsed.select(*typed, record.alias("record"), reason.alias("reason"))
