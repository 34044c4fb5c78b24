"""Scores of all repos in one job against single runs of the archive detector."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from starsift.config import ArchiveRules, ScanTarget
from starsift.operators.labels import STAR_STATS_COLUMNS
from starsift.plans import archive_jobs
from starsift.plans.archive_detector import ArchiveDetector
from starsift.plans.archive_wide import score_every_repo
from starsift.schemas import ARCHIVE_EVENTS
from starsift.sources.tables import targets_frame


def events(rng, n_accounts=60, n_repos=25):
    """Made-up activity: rings on a few repos, scattered accounts, a heavy one, bots and nulls."""
    rows = []

    def add(kind, actor, repo, day, org=None):
        when = dt.datetime(2025, 11, day, rng.randrange(24))
        rows.append((len(rows), kind, actor, None, repo, org, None, when, when.date()))

    for a in range(n_accounts):
        if a < 20:
            for r in {a % 4, 4, 5, 6} | ({7} if rng.random() < 0.5 else set()):
                add("WatchEvent", f"ring{a}", f"o/r{r}", 3)
        elif a < 30:
            add("WatchEvent", f"once{a}", f"o/r{a % 3}", rng.randrange(1, 28))
        else:
            for _ in range(rng.randrange(1, 15)):
                kind = rng.choice(["WatchEvent", "PushEvent", "ForkEvent"])
                add(kind, f"user{a}", f"o/r{rng.randrange(n_repos)}", rng.randrange(1, 28), rng.choice([None, "o", "p"]))
    for r in range(12):
        add("WatchEvent", "busy", f"o/r{r}", 4)
    add("WatchEvent", "some[bot]", "o/r1", 4)
    add("WatchEvent", None, "o/r1", 4)
    add("WatchEvent", "user31", None, 4)
    add("PushEvent", "user32", None, 4)
    return rows + rows[:9]


@pytest.mark.parametrize("seed,rules", [(1, ArchiveRules(heavy_repos=9)), (2, ArchiveRules(heavy_repos=9, suspicious_min_shared=2.0, min_repo_actors=3)), (3, ArchiveRules(cluster_min_share=0.2, min_pair_actors=3))])
def test_every_repo_equals_its_own_run(spark, seed, rules):
    archive = spark.createDataFrame(events(random.Random(seed)), ARCHIVE_EVENTS)
    got = {r[0]: tuple(r[1:]) for r in score_every_repo(archive, rules).select("target_repo", *STAR_STATS_COLUMNS).collect()}
    stars = archive.where("type = 'WatchEvent' and not endswith(actor_login, '[bot]') and repo_name is not null")
    repos = [r[0] for r in stars.groupBy("repo_name").agg(F.count_distinct("actor_login").alias("n")).where("n > 1").collect()]
    targets = targets_frame(spark, [ScanTarget(r, dt.date(2025, 10, 1), dt.date(2025, 12, 31)) for r in repos])
    single = ArchiveDetector(archive, targets, rules).checkpointed().star_stats()
    assert got == {r[0]: tuple(r[1:]) for r in single.select("target_repo", *STAR_STATS_COLUMNS).collect()}
    assert any(r[2] for r in got.values())


def test_sample_archive_equals_single_runs(spark, sf0001):
    got = {r[0]: tuple(r[1:]) for r in archive_jobs.archive_wide_scoring(spark, sf0001).collect()}
    target = archive_jobs.DEFAULT_TARGET
    assert got[target.repo] == tuple(archive_jobs.archive_star_stats(spark, sf0001).first())
    ten = sorted(got, key=lambda r: (-got[r][0], r))[:10]
    archive = archive_jobs.archive_in_range(spark, sf0001, target.start_day, target.end_day)
    targets = targets_frame(spark, [ScanTarget(r, target.start_day, target.end_day) for r in ten])
    for row in ArchiveDetector(archive, targets).checkpointed().star_stats().select("target_repo", *STAR_STATS_COLUMNS).collect():
        assert got[row[0]] == tuple(row[1:])


def test_empty_archive_has_no_scores(spark):
    assert score_every_repo(spark.createDataFrame([], ARCHIVE_EVENTS)).count() == 0
