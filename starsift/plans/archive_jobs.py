"""Named archive-detector jobs: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` is a folder of the input tables (see
:func:`starsift.sources.tables.read_table`). Single-target jobs score
``target`` (by default the flagship target of the bundled sample archive) over
its shard range; multi-target jobs score every row of ``scan_targets``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.config import (
    CLUSTER,
    DEFAULT_ARCHIVE_RULES,
    LOW_ACTIVITY,
    UNKNOWN,
    ArchiveRules,
    ScanTarget,
)
from starsift.functions.columns import event_label, is_human_login, utc_date
from starsift.operators import labels as L
from starsift.operators.actors import OVERLAP_COLUMNS
from starsift.operators.cohort import ACTION_COLUMNS, exclude_bots
from starsift.operators.repos import ACTIVITY_COLUMNS
from starsift.operators.repos import OVERLAP_COLUMNS as OVERLAP_COLUMNS_OF_REPOS
from starsift.plans.archive_detector import ArchiveDetector, detect_from_archive
from starsift.schemas import ARCHIVE_COLUMNS
from starsift.session import job_dir
from starsift.sources.sinks import replace_table
from starsift.sources.tables import (
    archive_in_range,
    read_table,
    target_bounds,
    targets_frame,
)

DEFAULT_TARGET = ScanTarget("lumenforge/quickgrid", dt.date(2025, 10, 1), dt.date(2025, 12, 31))


def detector(
    spark: SparkSession,
    data_dir: str,
    target: ScanTarget = DEFAULT_TARGET,
    rules: ArchiveRules = DEFAULT_ARCHIVE_RULES,
    checkpoint: bool = True,
) -> ArchiveDetector:
    """The archive detector for one target.

    With ``checkpoint`` (the default) the actions table, and each relation
    that several branches read, is stored once (``ArchiveDetector.checkpointed``):
    the archive is scanned once for the cohort and once for its events, and
    later stages start from the stored rows instead of repeating the scan in
    every branch. Jobs that stop at the cohort or the actions pass ``False``.
    """
    archive = archive_in_range(spark, data_dir, target.start_day, target.end_day)
    d = ArchiveDetector(archive, targets_frame(spark, [target]), rules, star_repos=(target.repo,))
    return d.checkpointed() if checkpoint else d


def all_targets_detector(
    spark: SparkSession,
    data_dir: str,
    rules: ArchiveRules = DEFAULT_ARCHIVE_RULES,
    checkpoint: bool = True,
) -> ArchiveDetector:
    """The archive detector for every row of ``scan_targets``, each over its own range."""
    targets = read_table(spark, data_dir, "scan_targets")
    lo, hi = target_bounds(targets)
    archive = archive_in_range(spark, data_dir, lo, hi)
    d = ArchiveDetector(archive, targets, rules)
    return d.checkpointed() if checkpoint else d


# scans and the cohort


def scan_archive_range(
    spark: SparkSession,
    data_dir: str,
    start: dt.date = dt.date(2025, 11, 1),
    end: dt.date = dt.date(2025, 11, 30),
) -> DataFrame:
    """Archive rows whose day shard lies in [start, end]; only those shards are read."""
    return archive_in_range(spark, data_dir, start, end)


def target_star_events(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Star events on the target in its range, bots and repeats kept."""
    d = detector(spark, data_dir, target, checkpoint=False)
    return d.target_star_events().select(
        "event_id", F.col("actor_login").alias("login"), "created_at", "day"
    )


def exclude_bot_actors(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """In-range archive rows by non-bot accounts with a login."""
    archive = archive_in_range(spark, data_dir, target.start_day, target.end_day)
    return exclude_bots(archive).select(
        "event_id", F.col("actor_login").alias("login"), "type", "day"
    )


def star_cohort(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Distinct non-bot accounts that starred the target in its range."""
    return detector(spark, data_dir, target, checkpoint=False).cohort().select("actor")


def cohort_event_rows(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Every in-range archive row of a cohort member, unchanged, repeats kept."""
    return detector(spark, data_dir, target, checkpoint=False).cohort_event_rows().select(*ARCHIVE_COLUMNS)


def event_labels(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Each in-range archive row's event label: type plus the JSON of the payload's action."""
    archive = archive_in_range(spark, data_dir, target.start_day, target.end_day)
    return archive.select("event_id", event_label("type", "payload").alias("event"))


def cohort_actions(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """The actions table of the target."""
    return detector(spark, data_dir, target, checkpoint=False).actions().select(*ACTION_COLUMNS)


# actor side


def actor_activity(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per cohort actor: sorted sets, activity bounds, star time and counts."""
    return detector(spark, data_dir, target, checkpoint=False).actor_activity().drop("target_repo")


def heavy_actors(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Cohort actors on more than 200 distinct repos."""
    return detector(spark, data_dir, target, checkpoint=False).heavy_actors().select("actor", "n_repos")


def light_actions(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Actions of non-heavy cohort actors."""
    # The output keeps the raw payload, which stored actions leave out.
    return detector(spark, data_dir, target, checkpoint=False).light_actions().select(*ACTION_COLUMNS)


def low_activity_actors(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Cohort actors that did almost nothing in the range but star the target."""
    counts = detector(spark, data_dir, target, checkpoint=False).actor_counts()
    return counts.where(L.low_activity_rule()).select("actor", "n")


def low_activity_share(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """One row: cohort size, low-activity actors and their share (NULL for an empty cohort)."""
    d = detector(spark, data_dir, target, checkpoint=False)
    g = d.actor_counts().groupBy("target_repo").agg(
        F.count(F.lit(1)).alias("cohort"), F.count_if(L.low_activity_rule()).alias("low")
    )
    j = d.targets.select("target_repo").join(g, "target_repo", "left")
    cohort = F.coalesce(F.col("cohort"), F.lit(0)).cast("long")
    low = F.coalesce(F.col("low"), F.lit(0)).cast("long")
    return j.select(
        cohort.alias("cohort"), low.alias("low"), F.try_divide(low, cohort).cast("double").alias("share")
    )


def actor_overlap(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per cohort actor: mean overlap with all other members and the values shared with anyone."""
    o = detector(spark, data_dir, target).actor_overlap()
    return o.select("actor", "n", "n_repos", "actions_per_repo", *OVERLAP_COLUMNS)


# repo side


def repo_activity(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per repo touched by light cohort actors: sorted sets, bounds and counts."""
    return detector(spark, data_dir, target).repo_activity().drop("target_repo")


def shared_repos(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Repos touched by at least two light cohort actors."""
    d = detector(spark, data_dir, target)
    return d.repo_actor_counts().where(F.col("n_actors") >= d.rules.min_repo_actors).select(
        "repo", "n_actors"
    )


def repo_pairs(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Ordered pairs of shared repos with at least two light actors in common, and their overlaps."""
    p = detector(spark, data_dir, target).repo_pairs()
    return p.select(
        "repo",
        "repo2",
        "n_events_overlap",
        "n_dates_overlap",
        "n_actor_overlap",
        "n_org_overlap",
        "p_events_overlap",
        "p_dates_overlap",
        "p_actor_overlap",
        "p_org_overlap",
        "actor_overlap",
    )


def repo_overlap(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per repo with a partner: its activity, mean overlaps and the values shared with any partner."""
    d = detector(spark, data_dir, target)
    return d.with_actors(d.repo_overlap()).select(
        "repo",
        "events",
        "min_activity",
        "max_activity",
        "star_time",
        "dates",
        "n",
        "actors",
        "orgs",
        "n_events",
        "n_dates",
        "n_actors",
        "n_orgs",
        *OVERLAP_COLUMNS_OF_REPOS[:-1],
        "actor_overlap",
        "org_overlap",
        "actions_per_actor",
    )


def suspicious_repos(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Repos whose partners share many light cohort actors with them, on average."""
    return detector(spark, data_dir, target).suspicious_repos().select("repo")


def repo_labels(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Every repo with a partner, marked activity cluster or unknown."""
    d = detector(spark, data_dir, target)
    overlaps = [*OVERLAP_COLUMNS_OF_REPOS[:-1], "actor_overlap", "org_overlap"]
    return d.with_actors(d.repo_summary()).select("repo", "n_actors", "n", "actions_per_actor", *overlaps, "fake_acct")


# labels and score


def actor_suspicious_overlap(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per compared actor: its suspicious repos, their number and share of its repos."""
    return detector(spark, data_dir, target).actor_suspicious_overlap().select(
        "actor", "spammy_repo_overlap", "n_spammy_repo_overlap", "p_spammy_repo_overlap"
    )


def activity_cluster_actors(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Compared actors meeting the activity-cluster rule."""
    x = detector(spark, data_dir, target).actor_suspicious_overlap()
    return x.where(L.activity_cluster_rule()).select(
        "actor", "n_spammy_repo_overlap", "p_spammy_repo_overlap", "actions_per_repo"
    )


LABEL_COLUMNS = [
    "actor",
    "n",
    "n_dates",
    "n_repos",
    "n_orgs",
    "actions_per_repo",
    "n_spammy_repo_overlap",
    "p_spammy_repo_overlap",
    "fake_acct",
]


def actor_labels(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Every compared cohort actor with its label."""
    return detector(spark, data_dir, target).actor_labels().select(*LABEL_COLUMNS)


def archive_star_stats(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """The one-row score from the actor labels."""
    return detector(spark, data_dir, target).star_stats().select(*L.STAR_STATS_COLUMNS)


def archive_detector_run(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Score the target end to end, storing the actions, summaries and score tables.

    Tables go to this job's folder under the session's checkpoint directory;
    the overlap relations and suspicious repos become temporary views.
    """
    out = job_dir(spark, "archive_detector_run", data_dir, target)
    result = detect_from_archive(detector(spark, data_dir, target, checkpoint=False), out)
    return result.star_stats.select(*L.STAR_STATS_COLUMNS)


def monthly_star_stats(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """The target's score recomputed for each calendar month of its range on its own."""
    parts = []
    month = target.start_day.replace(day=1)
    while month <= target.end_day:
        nxt = (month + dt.timedelta(days=32)).replace(day=1)
        sub = ScanTarget(target.repo, month, nxt - dt.timedelta(days=1))
        parts.append(
            detector(spark, data_dir, sub).star_stats().select(
                F.lit(month).alias("month"), *L.STAR_STATS_COLUMNS
            )
        )
        month = nxt
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


SHARED_GRID = (3, 4, 5)
SHARE_GRID = (0.25, 0.5, 0.75)


def threshold_sensitivity(
    spark: SparkSession,
    data_dir: str,
    target: ScanTarget = DEFAULT_TARGET,
    shared_grid=SHARED_GRID,
    share_grid=SHARE_GRID,
) -> DataFrame:
    """The target's score under a grid of suspicious-repo and cluster thresholds.

    The repo statistics and actor counts are computed once. Each actor's
    suspicious-repo count is taken for every ``min_shared`` value in one pass,
    and the grid is expanded per actor with a generator, not a join.
    """
    d = detector(spark, data_dir, target)
    r = d.rules
    stats = d.partner_stats()
    n, p = F.col("n_actor_overlap"), F.col("p_actor_overlap")
    flags = [
        ((n >= ms) | ((n >= r.suspicious_alt_shared) & (p >= r.suspicious_min_share))).alias(f"s{ms}")
        for ms in shared_grid
    ]
    marked = stats.select("target_repo", "repo", *flags)
    hits = d.repo_edges().join(marked, ["target_repo", "repo"]).groupBy("target_repo", "actor").agg(
        *[F.count_if(F.col(f"s{ms}")).alias(f"h{ms}") for ms in shared_grid]
    )
    base = d.compared_actors().join(hits, ["target_repo", "actor"], "left")
    grid = F.array(
        *[
            F.struct(
                F.lit(ms).cast("int").alias("min_shared"),
                F.lit(sh).cast("double").alias("min_share"),
                F.coalesce(F.col(f"h{ms}"), F.lit(0)).cast("long").alias("n_spammy_repo_overlap"),
            )
            for ms in shared_grid
            for sh in share_grid
        ]
    )
    g = base.select("target_repo", "n", "n_dates", "n_repos", "n_orgs", "actions_per_repo", F.inline(grid))
    g = g.withColumn("p_spammy_repo_overlap", F.col("n_spammy_repo_overlap") / F.col("n_repos"))
    cluster = (
        (F.col("n_spammy_repo_overlap") >= r.cluster_min_repos)
        & (F.col("p_spammy_repo_overlap") > F.col("min_share"))
        & (F.col("actions_per_repo") < r.cluster_max_actions_per_repo)
    )
    label = F.when(cluster, F.lit(CLUSTER)).when(L.low_activity_rule(r), F.lit(LOW_ACTIVITY)).otherwise(
        F.lit(UNKNOWN)
    )
    labelled = g.withColumn("fake_acct", label)
    counts = labelled.groupBy("min_shared", "min_share").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fake_acct").contains("suspected")).alias("fake"),
        F.count_if(F.col("fake_acct").contains("cluster")).alias("cluster"),
        F.count_if(F.col("fake_acct").contains("low")).alias("low"),
        F.count_if(F.col("fake_acct") == UNKNOWN).alias("real"),
    )
    combos = spark.createDataFrame(
        [(ms, float(sh)) for ms in shared_grid for sh in share_grid], "min_shared int, min_share double"
    )
    j = combos.join(counts, ["min_shared", "min_share"], "left")
    z = F.lit(0).cast("long")
    total = F.coalesce(F.col("total").cast("long"), z)
    fake = F.coalesce(F.col("fake").cast("long"), z)
    return j.select(
        "min_shared",
        "min_share",
        total.alias("total_users_starring_repo"),
        fake.alias("fake_stars"),
        F.coalesce(F.col("cluster").cast("long"), z).alias("fake_stars_activity_cluster"),
        F.coalesce(F.col("low").cast("long"), z).alias("fake_stars_low_activity"),
        F.coalesce(F.col("real").cast("long"), z).alias("real_stars"),
        (F.try_divide(fake, total) * 100.0).cast("double").alias("p_fake"),
    )


def label_event_mix(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per (label, event label): action rows and distinct actors."""
    d = detector(spark, data_dir, target)
    labels = d.actor_labels().select("target_repo", "actor", "fake_acct")
    j = d.actions().join(labels, ["target_repo", "actor"])
    return j.groupBy("fake_acct", "event").agg(
        F.count(F.lit(1)).cast("long").alias("rows"), F.count_distinct("actor").cast("long").alias("actors")
    )


def labelled_stars_by_day(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Daily stars of labelled actors by label, with running totals.

    Grouped by day first; the running window then spans one row per day.
    """
    d = detector(spark, data_dir, target)
    lab = d.actor_labels().where(F.col("star_time").isNotNull())
    daily = lab.groupBy(utc_date("star_time").alias("date")).agg(
        F.count(F.lit(1)).cast("long").alias("all_count"),
        F.count_if(F.col("fake_acct") == CLUSTER).cast("long").alias("cluster_count"),
        F.count_if(F.col("fake_acct") == LOW_ACTIVITY).cast("long").alias("low_count"),
        F.count_if(F.col("fake_acct") == UNKNOWN).cast("long").alias("unknown_count"),
    )
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "date",
        "all_count",
        "cluster_count",
        "low_count",
        "unknown_count",
        F.sum("all_count").over(w).cast("long").alias("all_total"),
        F.sum("unknown_count").over(w).cast("long").alias("real_total"),
    )


def suspicious_repo_members(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Per suspicious repo, the compared actors who touched it, their label and activity there."""
    d = detector(spark, data_dir, target)
    key = ["target_repo", "repo"]
    acts = d.actions().join(d.suspicious_repos(), key, "left_semi")
    per = acts.groupBy("target_repo", "repo", "actor").agg(
        F.count(F.lit(1)).cast("long").alias("n_actions"), F.min("created_at").alias("first_at")
    )
    labels = d.actor_labels().select("target_repo", "actor", "fake_acct")
    return per.join(labels, ["target_repo", "actor"]).select(
        "repo", "actor", "fake_acct", "n_actions", "first_at"
    )


# many targets in one job


def multi_target_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listed target, each over its own range; writes one score table."""
    d = all_targets_detector(spark, data_dir)
    out = job_dir(spark, "multi_target_scoring", data_dir)
    return replace_table(d.star_stats(), out + "/star_stats").select(
        "target_repo", *L.STAR_STATS_COLUMNS
    )


def multi_target_actor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actor labels of every listed target, tagged with the target."""
    return all_targets_detector(spark, data_dir).actor_labels().select(
        "target_repo", "actor", "n_repos", "n_spammy_repo_overlap", "fake_acct"
    )


def multi_target_suspicious_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suspicious repos of every listed target with their partner statistics."""
    d = all_targets_detector(spark, data_dir)
    return d.partner_stats().join(d.suspicious_repos(), ["target_repo", "repo"], "left_semi").select(
        "target_repo", "repo", "n_actors", "n_actor_overlap", "p_actor_overlap"
    )


def multi_target_repo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repo summary of every listed target in one table, which replaces the last one."""
    summary = all_targets_detector(spark, data_dir).repo_summary()
    stored = replace_table(summary, job_dir(spark, "multi_target_repo_summary", data_dir) + "/repo_summary")
    return stored.select("target_repo", "repo", *ACTIVITY_COLUMNS, *OVERLAP_COLUMNS_OF_REPOS, "fake_acct")


def cross_target_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts judged inauthentic for two or more listed targets."""
    lab = all_targets_detector(spark, data_dir).actor_labels()
    sus = lab.where(F.col("fake_acct").contains("suspected"))
    g = sus.groupBy("actor").agg(
        F.count(F.lit(1)).cast("long").alias("n_targets"),
        F.array_sort(F.collect_list("target_repo")).alias("targets"),
    )
    return g.where(F.col("n_targets") >= 2)


def cohort_sizes_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed target: cohort, heavy actors, actions and raw star events."""
    d = all_targets_detector(spark, data_dir)
    counts = d.actor_counts().groupBy("target_repo").agg(
        F.count(F.lit(1)).alias("cohort"),
        F.count_if(F.col("n_repos") > d.rules.heavy_repos).alias("heavy"),
        F.sum("n").alias("actions"),
    )
    stars = d.target_star_events().groupBy("target_repo").agg(F.count(F.lit(1)).alias("star_events"))
    j = d.targets.select("target_repo").join(counts, "target_repo", "left").join(
        stars, "target_repo", "left"
    )
    z = F.lit(0).cast("long")
    return j.select(
        "target_repo",
        *[F.coalesce(F.col(c).cast("long"), z).alias(c) for c in ("cohort", "heavy", "actions", "star_events")],
    )


def archived_stars_missing_from_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort logins of each listed target absent from its landed star list."""
    d = all_targets_detector(spark, data_dir, checkpoint=False)
    stars = read_table(spark, data_dir, "repo_stars").select(
        F.col("repo").alias("target_repo"), F.col("user_login").alias("actor")
    )
    missing = d.cohort().join(stars, ["target_repo", "actor"], "left_anti")
    last = (
        d.target_star_events()
        .where(is_human_login("actor_login"))
        .groupBy("target_repo", F.col("actor_login").alias("actor"))
        .agg(F.max("created_at").alias("last_star_at"))
    )
    return missing.join(last, ["target_repo", "actor"]).select(
        "target_repo", F.col("actor").alias("login"), "last_star_at"
    )


# groups of suspicious repos and of clustered accounts


def suspicious_repo_campaigns(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Connected groups of suspicious repos (other than the target) that pair with each other."""
    from starsift.operators.graph import connected_components

    d = detector(spark, data_dir, target)
    sus = d.suspicious_repos().where(F.col("repo") != F.col("target_repo")).select("target_repo", "repo")
    pairs = (
        d.pair_counts()
        .join(sus, ["target_repo", "repo"], "left_semi")
        .join(sus.withColumnRenamed("repo", "repo2"), ["target_repo", "repo2"], "left_semi")
        .select(F.col("repo").alias("src"), F.col("repo2").alias("dst"))
    )
    comp = connected_components(sus.select(F.col("repo").alias("node")), pairs)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("repo"), F.col("component").alias("campaign"), "size"
    )


def ring_actor_groups(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Connected groups of activity-cluster accounts linked through the suspicious repos they touched.

    Nodes of the bipartite graph are tagged ('a' for accounts, 'r' for repos)
    so names cannot collide; each group is named by its smallest login.
    """
    from starsift.operators.graph import connected_components

    from starsift.session import materialize

    d = detector(spark, data_dir, target)
    # Nodes and edges both read the clustered accounts; store them once.
    cl = materialize(
        d.actor_labels().where(F.col("fake_acct") == CLUSTER).select("target_repo", "actor", "spammy_repo_overlap")
    )
    links = cl.select("target_repo", "actor", F.explode("spammy_repo_overlap").alias("repo")).where(
        F.col("repo") != F.col("target_repo")
    )
    a_node = F.concat(F.lit("a:"), F.col("actor"))
    r_node = F.concat(F.lit("r:"), F.col("repo"))
    nodes = cl.select(a_node.alias("node")).union(links.select(r_node.alias("node")))
    edges = links.select(a_node.alias("src"), r_node.alias("dst"))
    comp = connected_components(nodes, edges)
    tagged = comp.select(
        "component",
        F.substring("node", 1, 1).alias("kind"),
        F.expr("substring(node, 3)").alias("name"),
    )
    per = tagged.groupBy("component").agg(
        F.min(F.when(F.col("kind") == "a", F.col("name"))).alias("ring"),
        F.count_if(F.col("kind") == "a").cast("long").alias("ring_size"),
        F.count_if(F.col("kind") == "r").cast("long").alias("ring_repos"),
    )
    return (
        tagged.where(F.col("kind") == "a")
        .join(per, "component")
        .select(F.col("name").alias("actor"), "ring", "ring_size", "ring_repos")
    )


# approximate counts


def approx_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated cohort size of every listed target (0 for a target with no stars)."""
    from starsift.operators.sketches import approx_distinct

    d = all_targets_detector(spark, data_dir, checkpoint=False)
    stars = exclude_bots(d.target_star_events())
    est = approx_distinct(stars, ["target_repo"], "actor_login", "est_cohort", rsd=0.005)
    return d.targets.select("target_repo").join(est, "target_repo", "left").select(
        "target_repo", F.coalesce(F.col("est_cohort"), F.lit(0)).cast("long").alias("est_cohort")
    )


def approx_daily_actor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct non-bot actors per archive day shard, over the whole archive."""
    from starsift.operators.sketches import approx_distinct

    archive = read_table(spark, data_dir, "archive_events")
    return approx_distinct(exclude_bots(archive), ["day"], "actor_login", "est_actors", rsd=0.01)


def approx_repo_reach(spark: SparkSession, data_dir: str, target: ScanTarget = DEFAULT_TARGET) -> DataFrame:
    """Estimated distinct light cohort actors per repo the light cohort touched."""
    from starsift.operators.sketches import approx_distinct_of_many

    d = detector(spark, data_dir, target)
    light = d.light_actions().where(F.col("repo").isNotNull()).select("repo", "actor")
    return approx_distinct_of_many(light, ["repo"], "actor", "est_actors", rsd=0.01, exact_below=500)


def sample_cohort(cohort: DataFrame, fraction: float, seed: int) -> DataFrame:
    """A seeded Bernoulli sample of cohort accounts.

    Decided per account by a seeded hash of the login, so the same accounts
    are picked on every run and every cluster size, and an account is in or
    out for all of its events together.
    """
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("actor")), F.lit(1 << 30)) / float(1 << 30)
    return cohort.where(u < fraction)


def sampled_star_stats(
    spark: SparkSession, data_dir: str, fraction: float = 0.25, seed: int = 7
) -> DataFrame:
    """Estimated score of every listed target from a sample of its cohort accounts.

    Suspicious repos are found with the whole cohort; only the accounts to label
    are sampled, so each gets the label it has in a full run. Counts are scaled
    by 1 / fraction and the share suspected is taken from the sample: the
    estimate has sampling error but no bias, and a fraction of 1 gives the exact
    score.
    """
    d = all_targets_detector(spark, data_dir)
    overlap = L.actor_suspicious_overlap(
        sample_cohort(d.compared_actors(), fraction, seed), sample_cohort(d.repo_edges(), fraction, seed), d.suspicious_repos()
    )
    s = L.star_stats(L.classify_actors(overlap, d.rules), d.targets)
    n = sample_cohort(d.cohort(), fraction, seed).groupBy("target_repo").agg(F.count(F.lit(1)).cast("long").alias("sampled_actors"))
    scale = 1.0 / fraction
    j = s.join(n, "target_repo", "left")
    return j.select(
        "target_repo",
        F.lit(float(fraction)).alias("sample_fraction"),
        F.coalesce(F.col("sampled_actors"), F.lit(0)).cast("long").alias("sampled_actors"),
        *[
            F.round(F.col(c) * scale).cast("long").alias("est_" + c)
            for c in (
                "total_users_starring_repo",
                "fake_stars",
                "fake_stars_activity_cluster",
                "fake_stars_low_activity",
                "real_stars",
            )
        ],
        F.col("p_fake").alias("est_p_fake"),
    )


# every starred repo


def archive_wide_scoring(
    spark: SparkSession, data_dir: str, start: dt.date = DEFAULT_TARGET.start_day, end: dt.date = DEFAULT_TARGET.end_day
) -> DataFrame:
    """Score every repo in the archive that two accounts starred; replaces the stored score table."""
    from starsift.plans.archive_wide import score_every_repo

    scores = score_every_repo(archive_in_range(spark, data_dir, start, end))
    stored = replace_table(scores, job_dir(spark, "archive_wide_scoring", data_dir, start, end) + "/star_stats")
    return stored.select(F.col("target_repo").alias("repo"), *L.STAR_STATS_COLUMNS)


def star_burst_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of repos that the same accounts starred within the same hour, by day."""
    from starsift.operators.campaigns import burst_campaigns

    return burst_campaigns(read_table(spark, data_dir, "archive_events"))


def archive_rule_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the detector agrees with review verdicts under 81 combinations of its thresholds."""
    from starsift.operators.learn import latest_labels
    from starsift.operators.rule_fit import RuleGrid, fit_rules, suspicious_hits

    d, grid = all_targets_detector(spark, data_dir), RuleGrid()
    hits = suspicious_hits(d.repo_edges(), d.partner_stats(), grid.min_shared, d.rules)
    verdicts = latest_labels(read_table(spark, data_dir, "reviewed_accounts"))
    return fit_rules(d.compared_actors(), hits, verdicts.select("login", (F.col("label") == 1).alias("fake")), grid)


def archive_repair_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive with each event once, in the shard of its own day; the old archive stays as it is."""
    from starsift.operators.repair import repair_archive

    repaired = repair_archive(read_table(spark, data_dir, "archive_events"))
    return replace_table(repaired, job_dir(spark, "archive_repair_run", data_dir) + "/archive", ["day"]).select(*ARCHIVE_COLUMNS)
