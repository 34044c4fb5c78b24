"""Campaigns: repos that the same accounts starred within a short time of each other.

Works on the whole archive and needs no target. An account with few repos has few
stars, so its linked pairs are found inside its own row, without a join. Groups are
kept apart by day in one search for connected components: each node's name starts
with its day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.columns import utc_date
from starsift.operators.cohort import exclude_bots
from starsift.operators.graph import component_stars
from starsift.operators.skew import split_hot_join
from starsift.session import discard, materialize

PAIR = ["day", "repo", "repo2"]


@dataclass(frozen=True)
class BurstRules:
    """Two stars of an account are linked up to ``max_seconds`` apart; ``min_accounts`` links join two repos."""

    max_seconds: int = 3600
    min_accounts: int = 4


def star_lists(archive: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """(actor, stars): each light account's first star on every repo, as (at, repo) in order of time.

    Accounts with events of any kind on more than ``heavy_repos`` repos are left
    out, so that no list is longer than that.
    """
    star = F.when(F.col("type") == rules.star_type, F.unix_seconds("created_at"))
    first = (
        exclude_bots(archive, rules=rules)
        .where(F.col("repo_name").isNotNull())
        .groupBy(F.col("actor_login").alias("actor"), F.col("repo_name").alias("repo"))
        .agg(F.min(star).alias("at"))
    )
    light = first.groupBy("actor").agg(F.count("*").alias("n")).where(F.col("n") <= rules.heavy_repos)
    stars = first.join(light.select("actor"), "actor", "left_semi").where(F.col("at").isNotNull())
    return stars.groupBy("actor").agg(F.array_sort(F.collect_list(F.struct("at", "repo"))).alias("stars")).where(F.size("stars") > 1)


def linked_pairs(lists: DataFrame, burst: BurstRules = BurstRules()) -> DataFrame:
    """(day, repo, repo2, actor): pairs of repos, in order of name, whose stars lie close together.

    The day is that of the earlier star (UTC).
    """
    each = lists.select("actor", "stars", F.posexplode("stars").alias("i", "a"))
    later = F.slice("stars", F.col("i") + 2, F.size("stars"))
    near = F.filter(later, lambda b: b["at"] <= F.col("a.at") + burst.max_seconds)
    pairs = each.select("actor", "a", F.explode(near).alias("b"))
    return pairs.select(
        utc_date(F.timestamp_seconds("a.at")).alias("day"),
        F.least("a.repo", "b.repo").alias("repo"),
        F.greatest("a.repo", "b.repo").alias("repo2"),
        "actor",
    )


def burst_campaigns(archive: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES, burst: BurstRules = BurstRules()) -> DataFrame:
    """(day, repo, campaign, repos, accounts) of every repo that is joined to another on a day.

    ``campaign`` is the smallest name in the repo's group of that day; ``repos``
    and ``accounts`` are the group's sizes. Repeated events change nothing.
    """
    lists = materialize(star_lists(archive, rules))
    links = linked_pairs(lists, burst)
    joined = materialize(links.groupBy(*PAIR).agg(F.count("*").alias("n")).where(F.col("n") >= burst.min_accounts))

    def node(repo: str) -> F.Column:
        return F.concat_ws(" ", F.col("day").cast("string"), repo)

    groups = component_stars(joined.select(node("repo").alias("src"), node("repo2").alias("dst")))
    # the smallest repo of a group has no row of its own
    members = materialize(groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct()))
    named = joined.select(*PAIR, "n", node("repo").alias("node")).join(members, "node").select(*PAIR, "n", "component")
    accounts = split_hot_join(links, named, PAIR, "n").select("component", "actor").distinct()
    sizes = members.groupBy("component").agg(F.count("*").alias("repos"))
    sizes = sizes.join(accounts.groupBy("component").agg(F.count("*").alias("accounts")), "component")
    day_length = len("2025-01-01 ")
    found = members.join(sizes, "component").select(
        F.left("node", F.lit(day_length - 1)).cast("date").alias("day"),
        F.expr(f"substring(node, {day_length + 1})").alias("repo"),
        F.expr(f"substring(component, {day_length + 1})").alias("campaign"),
        "repos",
        "accounts",
    )
    result = materialize(found)
    discard(lists, joined, members)
    return result
