"""Scores kept current as new events come in: only targets that they touch are scored again."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.columns import is_human_login
from starsift.operators.cohort import TARGET_COLUMNS, in_target_range, star_cohort, target_star_events
from starsift.operators.labels import STAR_STATS_COLUMNS
from starsift.plans.archive_detector import ArchiveDetector
from starsift.schemas import ARCHIVE_COLUMNS
from starsift.session import materialize
from starsift.sources.sinks import replace_table
from starsift.sources.tables import target_bounds
from starsift.streaming.intake import added_events, take_in_files


def _in_bounds(archive: DataFrame, targets: DataFrame) -> DataFrame:
    low, high = target_bounds(targets)
    return archive if low is None else archive.where(F.col("day").between(F.lit(low), F.lit(high)))


def score_targets(archive: DataFrame, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """(target_repo, score) of every target over its own range."""
    scores = ArchiveDetector(_in_bounds(archive, targets), targets, rules).checkpointed().star_stats()
    return materialize(scores.select("target_repo", *STAR_STATS_COLUMNS))


def touched_targets(archive: DataFrame, added: DataFrame, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Targets whose score new events can change: starred anew, or with new activity of an old stargazer."""
    starred = target_star_events(added, targets, rules).where(is_human_login("actor_login", rules.bot_suffix))
    members = star_cohort(_in_bounds(archive, targets), targets, rules).join(targets.select(*TARGET_COLUMNS), "target_repo")
    active = added.select("actor_login", "day").distinct().join(members, F.col("actor_login") == F.col("actor")).where(in_target_range())
    names = starred.select("target_repo").unionByName(active.select("target_repo")).distinct()
    return targets.join(names, "target_repo", "left_semi").select(*TARGET_COLUMNS)


def rescore(
    scores: DataFrame, archive: DataFrame, added: DataFrame | None, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """``scores`` of ``targets`` over ``archive``, brought up to date with the ``added`` events."""
    touched = None if added is None else materialize(touched_targets(archive, added, targets, rules))
    if touched is None or touched.isEmpty():
        return scores
    grown = archive.select(*ARCHIVE_COLUMNS).unionByName(added.select(*ARCHIVE_COLUMNS))
    return scores.join(touched, "target_repo", "left_anti").unionByName(score_targets(grown, touched, rules))


def refresh_run(spark: SparkSession, files: str, archive: DataFrame, targets: DataFrame, out_dir: str) -> DataFrame:
    """Take the event files at ``files`` in and score every target before and after.

    ``out_dir`` keeps the added events, the quarantined lines and the score table,
    whose last version is replaced. The same files taken in again change nothing.
    """
    take_in_files(spark, files, archive, out_dir)
    before = score_targets(archive, targets)
    added = added_events(spark, out_dir)
    after = replace_table(rescore(before, archive, None if added is None else materialize(added), targets), os.path.join(out_dir, "star_stats"))
    old = before.select(
        "target_repo",
        F.col("total_users_starring_repo").alias("total_before"),
        F.col("fake_stars").alias("fake_before"),
        F.col("p_fake").alias("p_fake_before"),
    )
    return old.join(after, "target_repo").select(*old.columns, *STAR_STATS_COLUMNS)
