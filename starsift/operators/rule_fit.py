"""The archive detector's thresholds fitted to hand-review verdicts.

Whether a record is flagged changes at one point along each threshold. A record is
therefore placed once, by how many values of each threshold it passes, and records
are counted by place. The counts of every combination are sums over those places:
the grid costs one pass over the records, however many combinations it has.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.operators.actors import KEY
from starsift.operators.repos import RKEY
from starsift.operators.skew import split_hot_join


@dataclass(frozen=True)
class RuleGrid:
    """Values to try, each in rising order.

    ``min_shared`` stands for ``suspicious_min_shared``, ``min_repos`` and
    ``min_share`` for the activity cluster's limits, ``max_events`` for
    ``low_max_actions`` of :class:`~starsift.config.ArchiveRules`.
    """

    min_shared: tuple[int, ...] = (3, 4, 5)
    min_repos: tuple[int, ...] = (1, 2, 3)
    min_share: tuple[float, ...] = (0.25, 0.5, 0.75)
    max_events: tuple[int, ...] = (1, 2, 3)


def _passed(conditions: list[Column]) -> Column:
    """How many of the conditions hold."""
    return sum((F.coalesce(c, F.lit(False)).cast("int") for c in conditions), F.lit(0))


def suspicious_hits(repo_edges: DataFrame, partner_stats: DataFrame, values: tuple[int, ...], rules: ArchiveRules) -> DataFrame:
    """Per actor, ``hits``: how many of its repos are suspicious under each value of ``suspicious_min_shared``."""
    n, p = F.col("n_actor_overlap"), F.col("p_actor_overlap")
    other = (n >= rules.suspicious_alt_shared) & (p >= rules.suspicious_min_share)
    marks = partner_stats.select(*RKEY, "n_actors", *[((n >= v) | other).alias(f"s{i}") for i, v in enumerate(values)])
    marked = marks.where(F.greatest(*[f"s{i}" for i in range(len(values))]) if len(values) > 1 else F.col("s0"))
    touched = split_hot_join(repo_edges, marked, RKEY, "n_actors")
    return touched.groupBy(*KEY).agg(F.array(*[F.count_if(f"s{i}") for i in range(len(values))]).alias("hits"))


def fit_rules(
    actors: DataFrame, hits: DataFrame, verdicts: DataFrame, grid: RuleGrid = RuleGrid(), rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """One row for each combination: how records flagged under it agree with the verdicts.

    ``actors`` are the compared actors with their counts, ``hits`` comes from
    :func:`suspicious_hits`, and ``verdicts`` has (login, fake), one row a login. An
    account in the cohorts of two targets is two records. ``f1`` is null where
    nothing is flagged or fake; ``best`` marks all combinations with the highest.
    """
    reviewed = actors.join(verdicts, F.col("actor") == F.col("login")).join(hits, KEY, "left")
    low = (F.col("n_dates") == rules.low_dates) & (F.col("n_repos") == rules.low_repos) & (F.col("n_orgs") == rules.low_orgs)
    light = F.col("actions_per_repo") < rules.cluster_max_actions_per_repo

    def place(i: int) -> Column:
        h = F.coalesce(F.col("hits")[i], F.lit(0))
        return F.struct(
            F.lit(i).alias("shared"),
            _passed([light & (h >= v) for v in grid.min_repos]).alias("repos"),
            _passed([F.try_divide(h, F.col("n_repos")) > v for v in grid.min_share]).alias("share"),
        )

    places = F.inline(F.array(*[place(i) for i in range(len(grid.min_shared))]))
    # more events allowed flag more, so the values passed are the last ones
    events = _passed([low & (F.col("n") <= v) for v in grid.max_events]).alias("events")
    cells = reviewed.select("fake", events, places).groupBy("shared", "repos", "share", "events").agg(
        F.count_if("fake").alias("fake"), F.count_if(~F.col("fake")).alias("genuine")
    )
    combinations = [
        (s, r, p, e, grid.min_shared[s], grid.min_repos[r], float(grid.min_share[p]), grid.max_events[e])
        for s, r, p, e in product(*[range(len(v)) for v in (grid.min_shared, grid.min_repos, grid.min_share, grid.max_events)])
    ]
    names = ["min_shared", "min_repos", "min_share", "max_events"]
    tried = actors.sparkSession.createDataFrame(
        combinations, "shared int, r int, p int, e int, min_shared int, min_repos int, min_share double, max_events int"
    )
    flagged = ((F.col("repos") > F.col("r")) & (F.col("share") > F.col("p"))) | (F.col("events") >= len(grid.max_events) - F.col("e"))
    flagged = F.coalesce(flagged, F.lit(False))

    def total(column: str, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col(column))), F.lit(0)).cast("long")

    counted = tried.join(cells, "shared", "left").groupBy(*names).agg(
        total("fake", flagged).alias("tp"), total("genuine", flagged).alias("fp"), total("fake", ~flagged).alias("fn"), total("genuine", ~flagged).alias("tn")
    )
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double")
    scored = counted.withColumn("f1", f1)
    best = scored.agg(F.max("f1")).first()[0]
    return scored.withColumn("best", F.coalesce(F.col("f1") == F.lit(best).cast("double"), F.lit(False)))
