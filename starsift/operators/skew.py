"""Joins that split hot keys off before shuffling.

When every row of ``big`` matches one row of ``weights`` that carries how many
rows of ``big`` hold that key, the keys are split in two: hot keys, each
holding more than 1 / ``max_hot`` of all rows, and the rest. Since the weights
sum to the rows of ``big``, there are fewer than ``max_hot`` hot keys, so they
are broadcast with a proven size bound. Their rows are taken out of ``big``
before the rest is shuffled, so every key in the shuffled join holds at most
1 / ``max_hot`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 1000


def split_hot_join(
    big: DataFrame,
    weights: DataFrame,
    keys: list[str],
    weight_col: str,
    how: str = "inner",
    max_hot: int = MAX_HOT_KEYS,
) -> DataFrame:
    """``big.join(weights, keys, how)`` with hot keys broadcast and the rest shuffled.

    ``how`` is 'inner' or 'left_semi'. ``weight_col`` holds, per key, the
    number of rows of ``big`` with that key (any key of ``big`` missing from
    ``weights`` simply finds no match, as in the plain join).
    """
    total = weights.select(F.sum(weight_col)).scalar()
    is_hot = F.col(weight_col) * F.lit(max_hot) > total
    hot = weights.where(is_hot)
    cold = weights.where(~is_hot)
    shuffled = big.join(F.broadcast(hot.select(*keys)), keys, "left_anti")
    return big.join(F.broadcast(hot), keys, how).unionByName(shuffled.join(cold, keys, how))


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as a side of a join that shuffles both, for tables that grow with the input.

    Spark takes a stored table to be as large as its compressed files, and exploded
    rows as large as those they come from. It would broadcast tables through the
    driver that are many times larger in memory than the limit for that.
    """
    return df.hint("merge")


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread_by: str, how: str = "inner", salts: int = 16) -> DataFrame:
    """``big.join(small, keys, how)`` in one pass, with each key's rows dealt over ``salts`` partitions.

    For a ``small`` with few rows for each key, such as an aggregate: it is
    repeated ``salts`` times. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti';
    ``spread_by`` is a column of ``big`` that differs within a key.

    The copies come from a join, which Spark counts in the size of the result. It
    takes exploded rows to be as large as those they come from, and would broadcast
    all copies of a table that is just small enough itself.
    """
    spread = big.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = small.crossJoin(F.broadcast(small.sparkSession.range(salts).select(F.col("id").cast("int").alias("_salt"))))
    return spread.join(repeated, [*keys, "_salt"], how).drop("_salt")
