"""Approximate distinct counts with exact answers for small groups.

Estimates come from Spark's HyperLogLog++ aggregate (``approx_count_distinct``),
a fixed-size partial aggregate per group, so a hot group costs no more than a
cold one. Groups whose estimate is below ``exact_below`` are recounted exactly
from their own rows only; at those sizes the estimator's error is far below
the margin, so every group whose true count is small gets its exact count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.operators.skew import salted_join


def approx_distinct(
    df: DataFrame,
    keys: list[str],
    value: str,
    out: str,
    rsd: float = 0.01,
    exact_below: int = 1000,
) -> DataFrame:
    """Per group of ``keys``: estimated number of distinct non-NULL ``value``s in ``out``."""
    est = df.groupBy(*keys).agg(F.approx_count_distinct(value, rsd).alias("_est"))
    small = est.where(F.col("_est") < exact_below).select(*keys)
    exact = (
        df.join(small, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count_distinct(value).alias("_exact"))
    )
    return est.join(exact, keys, "left").select(
        *keys, F.coalesce(F.col("_exact"), F.col("_est")).cast("long").alias(out)
    )


def approx_distinct_of_many(df: DataFrame, keys: list[str], value: str, out: str, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """:func:`approx_distinct` for a great many groups, most of them small.

    An estimate takes some 13 KB for each group, however small it is. Groups of fewer
    than ``exact_below`` rows are therefore counted exactly from the start, so the
    memory for estimates is bounded by the rows, not by the number of groups.
    ``keys`` must not be NULL.
    """
    large = df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") >= exact_below).select(*keys)
    few = salted_join(df, large, keys, value, "left_anti").groupBy(*keys).agg(F.count_distinct(value).cast("long").alias(out))
    many = salted_join(df, large, keys, value, "left_semi")
    return few.unionByName(approx_distinct(many, keys, value, out, rsd, exact_below))
