"""The archive detector with every starred repo as its own target, in one job.

:class:`~starsift.plans.archive_detector.ArchiveDetector` starts from a list of
targets and copies each cohort's events for each target. Here nobody names a
target, so the work is shared instead:

* An account's own activity (rows, dates, repos, orgs) doesn't depend on the
  target. It is counted once.
* Every light account that starred a target has touched it. So the target shares
  exactly ``n_actors(r)`` light accounts with each repo ``r``, and its pairs need
  no join.
* Accounts of one cohort that touched the same shared repos are merged into one
  row with a weight before pairs are formed: a ring costs as much as one account.
* Pairs are formed inside the row of an account (at most ``heavy_repos`` repos),
  each once, and counted for both repos afterwards.
* An account can only be an activity cluster if the target has enough suspicious
  repos for its size; only then are its repos compared with them.

Scores equal those of a run with the repo as the only target over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.columns import utc_date
from starsift.operators.cohort import exclude_bots
from starsift.operators.labels import classify_actors, star_stats
from starsift.operators.repos import co_touched, suspicious_rule
from starsift.operators.skew import split_hot_join
from starsift.session import discard, materialize


def account_touches(archive: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """(actor, repo, date, org, n, starred): what each account did where and when, bots left out."""
    is_star = F.coalesce(F.col("type") == rules.star_type, F.lit(False)) & F.col("repo_name").isNotNull()
    return (
        exclude_bots(archive, rules=rules)
        .groupBy(
            F.col("actor_login").alias("actor"),
            F.col("repo_name").alias("repo"),
            utc_date("created_at").alias("date"),
            F.coalesce("org_login", F.lit(rules.no_org)).alias("org"),
        )
        .agg(F.count("*").alias("n"), F.max(is_star).alias("starred"))
    )


def stargazer_activity(touches: DataFrame) -> DataFrame:
    """Counts of every account that starred something, with a number ``a`` for its login."""
    counts = touches.groupBy("actor").agg(
        F.sum("n").alias("n"),
        F.count_distinct("date").alias("n_dates"),
        F.count_distinct("repo").alias("n_repos"),
        F.count_distinct("org").alias("n_orgs"),
        F.max("starred").alias("starred"),
    )
    rate = (F.col("n") / F.col("n_repos")).cast("double").alias("actions_per_repo")
    return counts.where("starred").select(F.monotonically_increasing_id().alias("a"), "actor", "n", "n_dates", "n_repos", "n_orgs", rate)


def _numbered_edges(touches: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (a, r, starred) of repos that two stargazers touched, and (r, repo, n_stars) of those repos."""
    pairs = touches.where(F.col("repo").isNotNull()).groupBy("actor", "repo").agg(F.max("starred").alias("starred"))
    named = materialize(pairs.join(accounts.select("a", "actor"), "actor").drop("actor"))
    found = named.groupBy("repo").agg(F.count("*").alias("n_edges"), F.count_if("starred").alias("n_stars"))
    repos = materialize(found.where("n_edges > 1").withColumn("r", F.monotonically_increasing_id()))
    edges = materialize(split_hot_join(named, repos, ["repo"], "n_edges").select("a", "r", "starred"))
    discard(named)
    return edges, repos


def _partner_stats(light: DataFrame, cohorts: DataFrame, rules: ArchiveRules) -> DataFrame:
    """(t, r, n_actors, n_actor_overlap, p_actor_overlap) of each target's repos with a partner.

    ``light`` has (a, r) and ``cohorts`` (t, a), both of light accounts only.
    """
    least = max(rules.min_repo_actors, rules.min_pair_actors)
    touched = cohorts.join(light, "a").where("r != t")
    n_actors = materialize(touched.groupBy("t", "r").agg(F.count("*").alias("n_actors")).where(F.col("n_actors") >= least))
    shared = split_hot_join(touched, n_actors, ["t", "r"], "n_actors", "left_semi")
    pairs = co_touched(shared, "t", "a", "r").where(F.col("n") >= rules.min_pair_actors)
    sides = pairs.select("t", F.explode(F.array("r", "r2")).alias("r"), F.col("n").alias("c"))
    hub = n_actors.select("t", F.explode(F.array("t", "r")).alias("r"), F.col("n_actors").alias("c"))
    sums = sides.unionByName(hub).groupBy("t", "r").agg(F.count("*").alias("partners"), F.sum("c").alias("total"))
    sizes = n_actors.unionByName(cohorts.groupBy("t").agg(F.count("*").alias("n_actors")).select("t", F.col("t").alias("r"), "n_actors"))
    return sums.join(sizes, ["t", "r"]).select(
        "t",
        "r",
        "n_actors",
        (F.col("total") / F.col("partners")).cast("double").alias("n_actor_overlap"),
        (F.col("total") / (F.col("partners") * F.col("n_actors"))).cast("double").alias("p_actor_overlap"),
    )


def _suspicious_touches(candidates: DataFrame, edges: DataFrame, suspicious: DataFrame, rules: ArchiveRules) -> DataFrame:
    """(t, a, hits): suspicious repos that each account touched, for accounts that could be an activity cluster."""
    per_target = suspicious.groupBy("t").agg(F.count("*").alias("n_suspicious"), F.count_if(F.col("r") == F.col("t")).alias("own"))
    enough = (F.col("n_suspicious") >= rules.cluster_min_repos) & (F.col("n_suspicious") > rules.cluster_min_share * F.col("n_repos"))
    light_use = F.col("actions_per_repo") < rules.cluster_max_actions_per_repo
    open_ = candidates.where(light_use).join(per_target, "t").where(enough).select("t", "a", "own")
    others = suspicious.where("r != t")
    touched = open_.join(edges.select("a", "r"), "a").where("r != t")
    met = split_hot_join(touched, others.select("t", "r", "n_actors"), ["t", "r"], "n_actors", "left_semi")
    # the target itself is touched by all of its accounts
    hits = met.select("t", "a", F.lit(1).alias("hit")).unionByName(open_.select("t", "a", F.col("own").alias("hit")))
    return hits.groupBy("t", "a").agg(F.sum("hit").alias("hits"))


def score_every_repo(archive: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """The score of every repo that at least two accounts starred: (target_repo, counts, p_fake)."""
    touches = materialize(account_touches(archive, rules))
    accounts = materialize(stargazer_activity(touches))
    edges, repos = _numbered_edges(touches, accounts)
    discard(touches)
    starred = repos.where("n_stars > 1").select(F.col("r").alias("t"), "repo", F.col("n_stars").alias("weight"))
    stars = split_hot_join(edges.where("starred").select("a", F.col("r").alias("t")), starred, ["t"], "weight", "left_semi")
    cohorts = materialize(stars.join(accounts.drop("actor"), "a"))
    is_light = F.col("n_repos") <= rules.heavy_repos
    light = edges.join(accounts.where(is_light).select("a"), "a", "left_semi").select("a", "r")
    stats = _partner_stats(light, cohorts.where(is_light).select("t", "a"), rules)
    suspicious = materialize(stats.where(suspicious_rule(rules)).select("t", "r", "n_actors"))
    hits = _suspicious_touches(cohorts, edges, suspicious, rules)
    n_hits = F.coalesce("hits", F.lit(0))
    labelled = classify_actors(
        cohorts.join(hits, ["t", "a"], "left")
        .withColumn("n_spammy_repo_overlap", n_hits)
        .withColumn("p_spammy_repo_overlap", n_hits / F.col("n_repos"))
        .withColumnRenamed("t", "target_repo"),
        rules,
    )
    scores = star_stats(labelled, starred.select(F.col("t").alias("target_repo")))
    return starred.join(scores, starred["t"] == scores["target_repo"]).select(
        F.col("repo").alias("target_repo"), *[c for c in scores.columns if c != "target_repo"]
    )
