"""Named jobs that learn from hand-review verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.operators import learn as ML
from starsift.operators import profiles as P
from starsift.sources.tables import read_table


def fake_profile_classifier(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A learned fake-account probability for every profiled login, trained on review verdicts."""
    current = P.current_profiles(read_table(spark, data_dir, "user_profiles"))
    scores, _ = ML.train_and_score(
        current, read_table(spark, data_dir, "repo_stars"), read_table(spark, data_dir, "reviewed_accounts"), seed
    )
    return scores


def profile_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep each cut-off of the ten-condition rule against review verdicts of stargazers.

    Each reviewed stargazer counts once, with the star date of its earliest
    listed star; one row per (condition, cut-off) with confusion counts,
    precision, recall and F1, and ``best`` on the best cut-off per condition.
    """
    stars = P.star_table(read_table(spark, data_dir, "repo_stars"))
    first = stars.groupBy("login").agg(F.min("star_date").alias("date")).select(
        F.col("login").alias("user"), "date"
    )
    current = P.current_profiles(read_table(spark, data_dir, "user_profiles"))
    enriched = P.enrich_stargazers(first, current)
    labels = ML.latest_labels(read_table(spark, data_dir, "reviewed_accounts")).withColumnRenamed("login", "username")
    reviewed = enriched.join(labels, "username")
    return ML.rule_fit(reviewed)
