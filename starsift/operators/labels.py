"""Actor and repo labels and the one-row score of the archive detector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.config import CLUSTER, DEFAULT_ARCHIVE_RULES, LOW_ACTIVITY, UNKNOWN, ArchiveRules
from starsift.operators.actors import KEY
from starsift.operators.repos import RKEY


def actor_suspicious_overlap(
    compared: DataFrame, repo_edges: DataFrame, suspicious: DataFrame
) -> DataFrame:
    """Per compared actor: its suspicious repos (sorted), their number and share of its repos.

    An equi join of the actor's repo edges with the suspicious repos, then a
    per-actor collect bounded by the actor's own repos. The target is in every
    actor's edges, so it stays out of the join and is added where it is
    suspicious. Actors with none get ``[]``, 0 and 0.0. Heavy actors get values too.
    """
    is_target = F.col("repo") == F.col("target_repo")
    hits = (
        repo_edges.where(~is_target)
        .join(suspicious.where(~is_target).select(*RKEY), RKEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.collect_list("repo").alias("_others"))
    )
    own = suspicious.where(is_target).select("target_repo", F.array("repo").alias("_own"))
    # at most one row for each target
    j = compared.join(hits, KEY, "left").join(F.broadcast(own), "target_repo", "left")
    none = F.array().cast("array<string>")
    spammy = F.array_sort(F.concat(F.coalesce("_others", none), F.coalesce("_own", none)))
    n_spammy = F.size(spammy).cast("long")
    return j.select(
        *[c for c in compared.columns],
        spammy.alias("spammy_repo_overlap"),
        n_spammy.alias("n_spammy_repo_overlap"),
        F.coalesce(F.try_divide(n_spammy, F.col("n_repos")), F.lit(0.0))
        .cast("double")
        .alias("p_spammy_repo_overlap"),
    )


def activity_cluster_rule(rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> F.Column:
    """An actor mostly and lightly touches suspicious repos."""
    return (
        (F.col("n_spammy_repo_overlap") >= rules.cluster_min_repos)
        & (F.col("p_spammy_repo_overlap") > rules.cluster_min_share)
        & (F.col("actions_per_repo") < rules.cluster_max_actions_per_repo)
    )


def low_activity_rule(rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> F.Column:
    """An actor did almost nothing in the range but star the target."""
    return (
        (F.col("n_dates") == rules.low_dates)
        & (F.col("n_repos") == rules.low_repos)
        & (F.col("n_orgs") == rules.low_orgs)
        & (F.col("n") <= rules.low_max_actions)
    )


def classify_actors(overlap: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Adds ``fake_acct``: the first matching of activity cluster, low activity, unknown."""
    label = (
        F.when(activity_cluster_rule(rules), F.lit(CLUSTER))
        .when(low_activity_rule(rules), F.lit(LOW_ACTIVITY))
        .otherwise(F.lit(UNKNOWN))
    )
    return overlap.withColumn("fake_acct", label)


def classify_repos(repo_rows: DataFrame, suspicious: DataFrame) -> DataFrame:
    """Adds ``fake_acct``: activity cluster when the repo is suspicious, else unknown."""
    marks = suspicious.select(*RKEY).withColumn("_suspicious", F.lit(True))
    j = repo_rows.join(marks, RKEY, "left")
    return j.withColumn(
        "fake_acct",
        F.when(F.col("_suspicious"), F.lit(CLUSTER)).otherwise(F.lit(UNKNOWN)),
    ).drop("_suspicious")


STAR_STATS_COLUMNS = [
    "total_users_starring_repo",
    "fake_stars",
    "fake_stars_activity_cluster",
    "fake_stars_low_activity",
    "real_stars",
    "p_fake",
]


def star_stats(labels: DataFrame, targets: DataFrame) -> DataFrame:
    """One score row per target: labelled actors, per-label counts and the percentage suspected.

    Targets with no labelled actor (fewer than two cohort members) get zero
    counts and a NULL ``p_fake``.
    """
    label = F.col("fake_acct")
    counts = labels.groupBy("target_repo").agg(
        F.count(F.lit(1)).alias("total_users_starring_repo"),
        F.count_if(label.contains("suspected")).alias("fake_stars"),
        F.count_if(label.contains("cluster")).alias("fake_stars_activity_cluster"),
        F.count_if(label.contains("low")).alias("fake_stars_low_activity"),
        F.count_if(label == UNKNOWN).alias("real_stars"),
    )
    j = targets.select("target_repo").join(counts, "target_repo", "left")
    zero = F.lit(0).cast("long")
    total = F.coalesce(F.col("total_users_starring_repo").cast("long"), zero)
    fake = F.coalesce(F.col("fake_stars").cast("long"), zero)
    return j.select(
        "target_repo",
        total.alias("total_users_starring_repo"),
        fake.alias("fake_stars"),
        F.coalesce(F.col("fake_stars_activity_cluster").cast("long"), zero).alias(
            "fake_stars_activity_cluster"
        ),
        F.coalesce(F.col("fake_stars_low_activity").cast("long"), zero).alias(
            "fake_stars_low_activity"
        ),
        F.coalesce(F.col("real_stars").cast("long"), zero).alias("real_stars"),
        (F.try_divide(fake, total) * F.lit(100.0)).cast("double").alias("p_fake"),
    )
