"""Repo-side statistics of the archive detector.

Repos are compared through the light actors they share. Every light actor emits
the pairs of its own repos, at most ``heavy_repos``, and the pair counts are a
partial aggregation (pairwise similarity by inverted index, Elsayed, Lin and
Oard, ACL 2008). No all-pairs join is made. Two things keep this small:

* Actors that touched the same shared repos are merged into one row with a
  weight first, so a ring costs as much as one account.
* Every cohort actor has touched the target. The target therefore shares all
  light actors of a repo with it, and is left out of the pairs that are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.sets import sorted_set
from starsift.operators.actors import KEY

RKEY = ["target_repo", "repo"]
PAIR_KEY = ["target_repo", "repo", "repo2"]


def light_actions(actions: DataFrame, heavy: DataFrame) -> DataFrame:
    """Actions of actors that are not heavy (anti join; repeats kept)."""
    return actions.join(heavy.select(*KEY), KEY, "left_anti")


def light_repo_edges(repo_edges: DataFrame, heavy: DataFrame) -> DataFrame:
    """(target_repo, actor, repo) rows of light actors."""
    return repo_edges.join(heavy.select(*KEY), KEY, "left_anti")


def repo_actor_counts(light_edges: DataFrame) -> DataFrame:
    """(target_repo, repo, n_actors): distinct light actors per repo."""
    return light_edges.groupBy(*RKEY).agg(F.count(F.lit(1)).cast("long").alias("n_actors"))


def shared_repo_edges(
    light_edges: DataFrame, n_actors: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """Edges on repos with at least ``min_repo_actors`` light actors, the only ones that pair.

    The target repo holds an edge of every light actor, so hot repos are
    split off and broadcast (:func:`~starsift.operators.skew.split_hot_join`).
    """
    from starsift.operators.skew import split_hot_join

    shared = n_actors.where(F.col("n_actors") >= rules.min_repo_actors)
    return split_hot_join(light_edges, shared, RKEY, "n_actors", how="left_semi")


def co_touched(edges: DataFrame, group: str, actor: str, repo: str) -> DataFrame:
    """(group, repo, repo2, n): actors of a group that touched both repos; each pair once, in order.

    ``edges`` holds each (group, actor, repo) once. Pairs are formed inside an
    actor's own row, so an actor must have a bounded number of repos.
    """
    sets = edges.groupBy(group, actor).agg(F.array_sort(F.collect_list(repo)).alias("_repos")).where(F.size("_repos") > 1)
    merged = sets.groupBy(group, "_repos").agg(F.count("*").alias("_weight"))
    first = merged.select(group, "_weight", "_repos", F.posexplode("_repos").alias("_at", repo))
    second = F.explode(F.slice("_repos", F.col("_at") + 2, F.size("_repos"))).alias(f"{repo}2")
    return first.select(group, repo, second, "_weight").groupBy(group, repo, f"{repo}2").agg(F.sum("_weight").alias("n"))


def repo_pair_counts(
    shared_edges: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """Ordered repo pairs sharing at least ``min_pair_actors`` light actors, with that count."""
    others = shared_edges.where(F.col("repo") != F.col("target_repo"))
    pairs = co_touched(others, "target_repo", "actor", "repo")
    with_target = others.groupBy(*RKEY).agg(F.count("*").alias("n")).select(*RKEY, F.col("target_repo").alias("repo2"), "n")
    once = pairs.unionByName(with_target).where(F.col("n") >= rules.min_pair_actors)
    sides = F.array(F.struct("repo", "repo2"), F.struct(F.col("repo2").alias("repo"), F.col("repo").alias("repo2")))
    return once.select("target_repo", F.inline(sides), F.col("n").cast("long").alias("n_actor_overlap"))


def repo_partner_stats(pair_counts: DataFrame, n_actors: DataFrame) -> DataFrame:
    """Per repo with a partner: partners, mean shared actors and mean share.

    Both means are one division of integer sums, so a tie on a threshold is
    decided exactly: n_actor_overlap = sum / partners and
    p_actor_overlap = sum / (partners * n_actors).
    """
    s = pair_counts.groupBy(*RKEY).agg(
        F.count(F.lit(1)).alias("partners"), F.sum("n_actor_overlap").alias("shared_sum")
    )
    return s.join(n_actors, RKEY).select(
        *RKEY,
        "n_actors",
        "partners",
        (F.col("shared_sum") / F.col("partners")).cast("double").alias("n_actor_overlap"),
        (F.col("shared_sum") / (F.col("partners") * F.col("n_actors")))
        .cast("double")
        .alias("p_actor_overlap"),
    )


def suspicious_rule(rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> F.Column:
    n, p = F.col("n_actor_overlap"), F.col("p_actor_overlap")
    return (n >= rules.suspicious_min_shared) | (
        (n >= rules.suspicious_alt_shared) & (p >= rules.suspicious_min_share)
    )


def suspicious_repos(
    partner_stats: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """(target_repo, repo) of repos meeting the suspicious-repo rule; the target may be one."""
    return partner_stats.where(suspicious_rule(rules)).select(*RKEY)


def _repo_aggregates(rules: ArchiveRules) -> list[Column]:
    """Sets, bounds and counts of a repo. The sets' sizes are bounded by the number of
    event labels, days in range and owning orgs, never by the cohort."""
    star = F.when(F.col("is_target_repo") & F.col("is_star"), F.col("created_at"))
    return [
        sorted_set("event").alias("events"),
        F.min("created_at").alias("min_activity"),
        F.max("created_at").alias("max_activity"),
        F.min(star).alias("star_time"),
        sorted_set("date").alias("dates"),
        F.count(F.lit(1)).alias("n"),
        sorted_set(F.coalesce(F.col("org"), F.lit(rules.no_org))).alias("orgs"),
    ]


ACTIVITY_COLUMNS = [
    "events",
    "min_activity",
    "max_activity",
    "star_time",
    "dates",
    "n",
    "orgs",
    "n_events",
    "n_dates",
    "n_actors",
    "n_orgs",
    "actions_per_actor",
]


def _with_sizes(repos: DataFrame) -> DataFrame:
    sizes = {f"n_{d}": F.size(d).cast("long") for d in ("events", "dates", "orgs")}
    return repos.withColumns(sizes).withColumn("actions_per_actor", (F.col("n") / F.col("n_actors")).cast("double"))


def repo_profiles(light_acts: DataFrame, n_actors: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Per repo of light actions: everything in :func:`repo_activity` but the list of actors."""
    g = light_acts.where(F.col("repo").isNotNull()).groupBy(*RKEY).agg(*_repo_aggregates(rules))
    return _with_sizes(g.join(n_actors, RKEY)).select(*RKEY, *ACTIVITY_COLUMNS)


def repo_activity(light_acts: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Per non-NULL repo of light actions: sorted sets, activity bounds, star time and counts."""
    named = light_acts.where(F.col("repo").isNotNull())
    g = named.groupBy(*RKEY).agg(*_repo_aggregates(rules), sorted_set("actor").alias("actors"))
    sized = _with_sizes(g.withColumn("n_actors", F.size("actors").cast("long")))
    at = ACTIVITY_COLUMNS.index("orgs")
    return sized.select(*RKEY, *ACTIVITY_COLUMNS[:at], "actors", *ACTIVITY_COLUMNS[at:])


def _repo_small_sets(light_acts: DataFrame, rules: ArchiveRules) -> DataFrame:
    """Per repo: events, dates and orgs arrays. Their sizes are bounded by the
    number of event labels, days in range and owning orgs, never by the cohort."""
    return (
        light_acts.where(F.col("repo").isNotNull())
        .groupBy(*RKEY)
        .agg(
            F.collect_set("event").alias("events"),
            F.collect_set("date").alias("dates"),
            F.collect_set(F.coalesce(F.col("org"), F.lit(rules.no_org))).alias("orgs"),
        )
    )


def pair_measures(
    light_acts: DataFrame,
    pair_counts: DataFrame,
    n_actors: DataFrame,
    rules: ArchiveRules = DEFAULT_ARCHIVE_RULES,
) -> DataFrame:
    """Surviving repo pairs, each once with repo < repo2: the sizes of their four
    intersections (``n_``) and of both repos' sets (``of_`` and ``of2_``).

    Events, dates and orgs are intersected as arrays joined onto the pairs;
    their sizes are bounded by the number of event labels, days in range and
    owning orgs, never by the cohort. Actor sets are never joined onto pairs.
    """
    sets = _repo_small_sets(light_acts, rules).join(n_actors, RKEY)
    left = sets.select(*RKEY, *SETS, F.col("n_actors").alias("of_actor"))
    right = sets.select(
        "target_repo", F.col("repo").alias("repo2"), *[F.col(c).alias(f"{c}2") for c in SETS], F.col("n_actors").alias("of2_actor")
    )
    j = pair_counts.where("repo < repo2").join(left, RKEY).join(right, ["target_repo", "repo2"])
    stems = {"events": "events", "dates": "dates", "org": "orgs"}
    return j.select(
        *PAIR_KEY,
        F.col("n_actor_overlap").alias("n_actor"),
        "of_actor",
        "of2_actor",
        *[F.size(F.array_intersect(c, f"{c}2")).cast("long").alias(f"n_{x}") for x, c in stems.items()],
        *[F.size(c).alias(f"of_{x}") for x, c in stems.items()],
        *[F.size(f"{c}2").alias(f"of2_{x}") for x, c in stems.items()],
    )


def pair_shared_actors(shared_edges: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """(target_repo, repo, repo2, actor_overlap): the sorted light actors each surviving pair shares.

    Each pair stands once, with repo < repo2. Actors that touched the same repos go
    through the pairs of these as one list.
    """
    sets = shared_edges.groupBy(*KEY).agg(F.array_sort(F.collect_list("repo")).alias("_repos")).where(F.size("_repos") > 1)
    merged = sets.groupBy("target_repo", "_repos").agg(F.collect_list("actor").alias("_actors"))
    first = merged.select("target_repo", "_actors", "_repos", F.posexplode("_repos").alias("_at", "repo"))
    second = F.explode(F.slice("_repos", F.col("_at") + 2, F.size("_repos"))).alias("repo2")
    return (
        first.select("target_repo", "repo", second, "_actors")
        .join(pair_counts.select(*PAIR_KEY), PAIR_KEY, "left_semi")
        .groupBy(*PAIR_KEY)
        .agg(F.array_sort(F.flatten(F.collect_list("_actors"))).alias("actor_overlap"))
    )


def repo_pairs(measures: DataFrame, shared_actors: DataFrame) -> DataFrame:
    """Ordered pairs of shared repos with their four overlaps and the shared actors."""
    stems = ("events", "dates", "actor", "org")

    def side(repo: str, repo2: str, of: str) -> Column:
        shares = [(F.col(f"n_{x}") / F.col(f"{of}_{x}")).cast("double").alias(f"p_{x}_overlap") for x in stems]
        return F.struct(F.col(repo).alias("repo"), F.col(repo2).alias("repo2"), *shares)

    sizes = [F.col(f"n_{x}").alias(f"n_{x}_overlap") for x in stems]
    both = F.inline(F.array(side("repo", "repo2", "of"), side("repo2", "repo", "of2")))
    return measures.join(shared_actors, PAIR_KEY).select("target_repo", *sizes, "actor_overlap", both)


UNION_COLUMNS = ("events_overlap", "dates_overlap", "org_overlap")
SETS = ("events", "dates", "orgs")


def partner_values(profiles: DataFrame, pair_counts: DataFrame) -> DataFrame:
    """Each pair of partners once, with its overlap sizes and the shared values that it can add.

    The target is a partner of every repo here, so values that a repo shares with
    the target are settled by that pair; every other pair lists only values that
    the target lacks, mostly none.
    """
    hub = profiles.where(F.col("repo") == F.col("target_repo")).select("target_repo", *[F.col(c).alias(f"hub_{c}") for c in SETS])
    # one row for each target, as long as its event labels, days and orgs
    sets = profiles.select(*RKEY, *SETS).join(F.broadcast(hub), "target_repo")
    second = profiles.select("target_repo", F.col("repo").alias("repo2"), *[F.col(c).alias(f"{c}2") for c in SETS])
    is_target = F.col("repo2") == F.col("target_repo")
    with_target = pair_counts.where(is_target).join(sets, RKEY)
    rest = pair_counts.where((F.col("repo") < F.col("repo2")) & ~is_target & (F.col("repo") != F.col("target_repo")))
    others = rest.join(sets, RKEY).join(second, ["target_repo", "repo2"])

    def measured(pairs: DataFrame, other: str, settled: str | None) -> DataFrame:
        common = {c: F.array_intersect(c, other.format(c)) for c in SETS}
        new = {c: F.array_except(v, settled.format(c)) if settled else v for c, v in common.items()}
        return pairs.select(
            *PAIR_KEY,
            "n_actor_overlap",
            *[F.size(v).cast("long").alias(f"s_{c}") for c, v in common.items()],
            *[v.alias(u) for u, v in zip(UNION_COLUMNS, new.values())],
        )

    return measured(with_target, "hub_{}", None).unionByName(measured(others, "{}2", "hub_{}"))


def _unions_over_partners(sides: DataFrame) -> DataFrame:
    """Per repo: the sorted distinct values of each array column over its partners.

    The arrays become tagged (column, value) rows that are made distinct before
    they are collected, so a repo with many partners is combined map-side.
    """
    def tag(name: str):
        return lambda v: F.struct(F.lit(name).alias("k"), v.cast("string").alias("v"))

    tagged = F.array(*[F.transform(F.col(c), tag(c)) for c in UNION_COLUMNS])
    rows = sides.select(*RKEY, F.explode(F.flatten(tagged)).alias("e")).select(*RKEY, "e.k", "e.v").distinct()
    g = rows.groupBy(*RKEY).agg(
        *[F.array_sort(F.collect_list(F.when(F.col("k") == c, F.col("v")))).alias(c) for c in UNION_COLUMNS]
    )
    return g.withColumn("dates_overlap", F.transform("dates_overlap", lambda v: v.cast("date")))


OVERLAP_COLUMNS = [
    "n_events_overlap",
    "n_dates_overlap",
    "n_actor_overlap",
    "n_org_overlap",
    "p_events_overlap",
    "p_dates_overlap",
    "p_actor_overlap",
    "p_org_overlap",
    "events_overlap",
    "dates_overlap",
    "org_overlap",
]


def repo_overlap(profiles: DataFrame, values: DataFrame) -> DataFrame:
    """Per repo with a partner: its activity, mean overlaps and the values shared with any partner.

    ``values`` comes from :func:`partner_values`. Each mean is a sum of integer
    intersection sizes divided once; each ``x_overlap`` array is the sorted distinct
    union of the pair intersections.
    """
    sides = values.withColumn("repo", F.explode(F.array("repo", "repo2"))).drop("repo2")
    sums = sides.groupBy(*RKEY).agg(
        F.count("*").alias("partners"),
        F.sum("n_actor_overlap").alias("s_actors"),
        *[F.sum(f"s_{c}").alias(f"s_{c}") for c in SETS],
    )
    j = profiles.join(sums, RKEY).join(_unions_over_partners(sides), RKEY, "left")
    stems = {"events": "events", "dates": "dates", "actors": "actor", "orgs": "org"}
    mean = [(F.col(f"s_{d}") / F.col("partners")).cast("double").alias(f"n_{x}_overlap") for d, x in stems.items()]
    share = [(F.col(f"s_{d}") / (F.col("partners") * F.col(f"n_{d}"))).cast("double").alias(f"p_{x}_overlap") for d, x in stems.items()]
    unions = [F.coalesce(c, F.array().cast(f"array<{'date' if c == 'dates_overlap' else 'string'}>")).alias(c) for c in UNION_COLUMNS]
    return j.select(*RKEY, *ACTIVITY_COLUMNS, *mean, *share, *unions)


def with_actor_lists(overlap: DataFrame, shared_edges: DataFrame) -> DataFrame:
    """``overlap`` with each repo's light ``actors`` and ``actor_overlap``, those shared with a partner.

    All actors of a repo have touched the target, which is its partner. Of the
    target's own actors, those count that touched another repo with a partner. The
    target's lists hold its light cohort.
    """
    partnered = shared_edges.join(overlap.select(*RKEY), RKEY, "left_semi")
    all_actors = partnered.groupBy(*RKEY).agg(sorted_set("actor").alias("actors"))
    linked = partnered.where(F.col("repo") != F.col("target_repo")).groupBy("target_repo").agg(sorted_set("actor").alias("_linked"))
    linked = linked.select("target_repo", F.col("target_repo").alias("repo"), "_linked")
    lists = all_actors.join(linked, RKEY, "left").select(*RKEY, "actors", F.coalesce("_linked", "actors").alias("actor_overlap"))
    return overlap.join(lists, RKEY)
