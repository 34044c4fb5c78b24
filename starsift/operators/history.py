"""Real-versus-raw star histories and profile scores.

Daily series are grouped by star date first, so the running totals are windows
over one row per calendar day (per target), never over individual stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FLAG_COLUMN = "matches_fake_heuristic"


def _keys(df: DataFrame, keys: list[str] | None) -> list[str]:
    return [k for k in (keys or []) if k in df.columns]


def daily_stars(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(series, date, count): stars per day over all rows ('raw') and unflagged ones ('real').

    A day with only flagged stars has a raw row and no real row.
    """
    k = _keys(classified, keys)
    per_day = classified.groupBy(*k, F.col("starred_at").alias("date")).agg(
        F.count(F.lit(1)).alias("raw"), F.count_if(F.col(FLAG_COLUMN) == 0).alias("real")
    )
    stacked = per_day.select(
        *k, "date", F.inline(F.array(
            F.struct(F.lit("raw").alias("series"), F.col("raw").alias("count")),
            F.struct(F.lit("real").alias("series"), F.col("real").alias("count")),
        ))
    )
    return stacked.where(F.col("count") > 0).select(
        *k, "series", "date", F.col("count").cast("long").alias("count")
    )


def cumulative_stars(daily: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Adds ``total_github_stars``, the running sum of ``count`` per series in date order."""
    k = _keys(daily, keys)
    w = (
        Window.partitionBy(*k, "series")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumn("total_github_stars", F.sum("count").over(w).cast("long"))


def star_history(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Both series on one date axis with running totals.

    One row per star date: raw_count, real_count (may be 0), raw_total and
    real_total. Totals run per value of ``keys`` (for example per target).
    """
    k = _keys(classified, keys)
    per_day = classified.groupBy(*k, F.col("starred_at").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("raw_count"),
        F.count_if(F.col(FLAG_COLUMN) == 0).cast("long").alias("real_count"),
    )
    w = Window.partitionBy(*k).orderBy("date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_day.select(
        *k,
        "date",
        "raw_count",
        "real_count",
        F.sum("raw_count").over(w).cast("long").alias("raw_total"),
        F.sum("real_count").over(w).cast("long").alias("real_total"),
    )


def profile_score(classified: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """(total, fake, p_fake): share of profiled stargazers the rule flags, in percent."""
    k = _keys(classified, keys)
    g = classified.groupBy(*k) if k else classified.groupBy()
    agg = g.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.count_if(F.col(FLAG_COLUMN) == 1).cast("long").alias("fake"),
    )
    return agg.select(
        *k, "total", "fake", (F.try_divide(F.col("fake"), F.col("total")) * 100.0).cast("double").alias("p_fake")
    )


def preview(stargazers: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` stargazers by date (ties by user, byte order) with the total count.

    A top-n: each task keeps its own first ``n`` rows and only those are
    merged; the total is a scalar subquery.
    """
    total = stargazers.select(F.count(F.lit(1)).cast("long")).scalar()
    first = stargazers.orderBy("date", "user").limit(n)
    return first.select("user", "date", total.alias("total"))


def sort_by_date(df: DataFrame, *tie_break: str) -> DataFrame:
    """Rows in ascending date order; ``tie_break`` orders those of one day."""
    return df.orderBy("date", *tie_break)
