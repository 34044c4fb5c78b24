"""Actor-side statistics of the archive detector.

The actor's sets (events, dates, repos, orgs) are kept in normalised form as
distinct ``(target_repo, actor, dim, value)`` rows, the *edges*. Counts,
value frequencies and the repo side are all computed from the edges with
partial aggregation; arrays are built only for the tables that show them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.sets import sorted_set

KEY = ["target_repo", "actor"]
DIMS = ("events", "dates", "repos", "orgs")
# Output name stems of the overlap columns, one per dimension.
OVERLAP_STEM = {"events": "events", "dates": "dates", "repos": "repo", "orgs": "org"}


def _no_org(rules: ArchiveRules) -> F.Column:
    return F.coalesce(F.col("org"), F.lit(rules.no_org))


def actor_edges(actions: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Distinct (target_repo, actor, dim, value) rows of the four actor sets.

    NULL repos are left out (they never count as a repo); a NULL org counts as
    the ``no org`` stand-in. Dates are ISO text here.
    """
    pairs = F.array(
        F.struct(F.lit("events").alias("dim"), F.col("event").alias("value")),
        F.struct(F.lit("dates").alias("dim"), F.col("date").cast("string").alias("value")),
        F.struct(F.lit("repos").alias("dim"), F.col("repo").alias("value")),
        F.struct(F.lit("orgs").alias("dim"), _no_org(rules).alias("value")),
    )
    return (
        actions.select(*KEY, F.inline(pairs))
        .where(F.col("value").isNotNull())
        .distinct()
    )


def actor_repo_edges(actions: DataFrame) -> DataFrame:
    """Distinct (target_repo, actor, repo) rows: who touched which repo (NULL repos left out)."""
    return actions.where(F.col("repo").isNotNull()).select(*KEY, "repo").distinct()


def actor_counts(actions: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Per actor: row count, activity bounds, star time and the four set sizes.

    One aggregation; the distinct counts are planned by Spark as a two-level
    (partial, then final) aggregation, so no per-actor array is built.
    """
    g = actions.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("created_at").alias("min_activity"),
        F.max("created_at").alias("max_activity"),
        F.min(F.when(F.col("is_target_repo") & F.col("is_star"), F.col("created_at"))).alias(
            "star_time"
        ),
        F.count_distinct("event").alias("n_events"),
        F.count_distinct("date").alias("n_dates"),
        F.count_distinct("repo").alias("n_repos"),
        F.count_distinct(_no_org(rules)).alias("n_orgs"),
    )
    return g.select(
        *KEY,
        "n",
        "min_activity",
        "max_activity",
        "star_time",
        *[F.col(f"n_{d}").cast("long").alias(f"n_{d}") for d in DIMS],
        F.try_divide(F.col("n"), F.col("n_repos")).cast("double").alias("actions_per_repo"),
    )


def actor_activity(actions: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Per actor: its sets as sorted arrays, activity bounds, star time and counts."""
    g = actions.groupBy(*KEY).agg(
        sorted_set("event").alias("events"),
        F.min("created_at").alias("min_activity"),
        F.max("created_at").alias("max_activity"),
        F.min(F.when(F.col("is_target_repo") & F.col("is_star"), F.col("created_at"))).alias(
            "star_time"
        ),
        sorted_set("date").alias("dates"),
        F.count(F.lit(1)).alias("n"),
        sorted_set("avatar_url").alias("actor_avatars"),
        sorted_set("repo").alias("repos"),
        sorted_set(_no_org(rules)).alias("orgs"),
    )
    return g.select(
        *KEY,
        "events",
        "min_activity",
        "max_activity",
        "star_time",
        "dates",
        "n",
        "actor_avatars",
        "repos",
        "orgs",
        F.size("events").cast("long").alias("n_events"),
        F.size("dates").cast("long").alias("n_dates"),
        F.size("repos").cast("long").alias("n_repos"),
        F.size("orgs").cast("long").alias("n_orgs"),
        F.try_divide(F.col("n"), F.size("repos")).cast("double").alias("actions_per_repo"),
    )


def cohort_sizes(counts: DataFrame) -> DataFrame:
    """(target_repo, n_cohort): actors with at least one action, per target."""
    return counts.groupBy("target_repo").agg(F.count(F.lit(1)).alias("n_cohort"))


def heavy_actors(counts: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Actors on more than ``heavy_repos`` distinct repos (exactly that many is light)."""
    return counts.where(F.col("n_repos") > rules.heavy_repos).select(*KEY, "n_repos")


def compared_actors(counts: DataFrame) -> DataFrame:
    """Actors of targets whose cohort has at least two members (the compared ones)."""
    sizes = cohort_sizes(counts).where(F.col("n_cohort") >= 2)
    return counts.join(sizes, "target_repo")


def actor_overlap_measures(edges: DataFrame, counts: DataFrame) -> DataFrame:
    """Mean overlap of each actor with all other cohort members, per dimension.

    Exact and pair-free. With N the cohort size, S(a) an actor's set and
    freq(v) the number of actors whose set holds v:

    * total(a) = sum over v in S(a) of (freq(v) - 1), the summed intersection
      sizes with all N - 1 others;
    * n_x_overlap = total / (N - 1); p_x_overlap = total / ((N - 1) |S(a)|);
    * x_overlap = values of S(a) with freq >= 2.

    ``freq`` is a partial aggregation by value, joined back to the edges with
    hot values (the target repo, ``no org``, common event labels) broadcast
    and the rest shuffled (:func:`~starsift.operators.skew.split_hot_join`).
    Targets with fewer than two actors give no rows.
    """
    from starsift.operators.skew import split_hot_join

    freq = edges.groupBy("target_repo", "dim", "value").agg(F.count(F.lit(1)).alias("freq"))
    e = split_hot_join(edges, freq, ["target_repo", "dim", "value"], "freq")
    aggs = []
    for d in DIMS:
        is_d = F.col("dim") == d
        aggs += [
            F.sum(F.when(is_d, F.col("freq") - 1)).alias(f"total_{d}"),
            F.array_sort(
                F.collect_list(F.when(is_d & (F.col("freq") >= 2), F.col("value")))
            ).alias(f"shared_{d}"),
        ]
    per_actor = e.groupBy(*KEY).agg(*aggs)
    base = compared_actors(counts)
    j = base.join(per_actor, KEY, "left")
    others = F.col("n_cohort") - 1
    cols = []
    for d in DIMS:
        total = F.coalesce(F.col(f"total_{d}"), F.lit(0))
        cols.append((total / others).cast("double").alias(f"n_{OVERLAP_STEM[d]}_overlap"))
    for d in DIMS:
        total = F.coalesce(F.col(f"total_{d}"), F.lit(0))
        cols.append(
            F.try_divide(total, others * F.col(f"n_{d}")).cast("double").alias(
                f"p_{OVERLAP_STEM[d]}_overlap"
            )
        )
    for d in DIMS:
        shared = F.coalesce(F.col(f"shared_{d}"), F.array().cast("array<string>"))
        if d == "dates":
            shared = F.transform(shared, lambda v: v.cast("date"))
        cols.append(shared.alias(f"{OVERLAP_STEM[d]}_overlap"))
    return j.select(*KEY, "n", "n_repos", "actions_per_repo", *cols)


OVERLAP_COLUMNS = [
    "n_events_overlap",
    "n_dates_overlap",
    "n_repo_overlap",
    "n_org_overlap",
    "p_events_overlap",
    "p_dates_overlap",
    "p_repo_overlap",
    "p_org_overlap",
    "events_overlap",
    "dates_overlap",
    "repo_overlap",
    "org_overlap",
]
