"""Star cohort and its actions (the first stage of the archive detector).

``targets`` is a scan-target table ``(target_repo, start_day, end_day)``. The
archive passed in should already be pruned to the union of the targets'
ranges (see :func:`starsift.sources.tables.scan_archive`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.functions.columns import event_label, is_human_login, utc_date
from starsift.schemas import ARCHIVE_COLUMNS

TARGET_COLUMNS = ["target_repo", "start_day", "end_day"]


def in_target_range(day_col: str = "day") -> F.Column:
    return F.col(day_col).between(F.col("start_day"), F.col("end_day"))


def target_star_events(
    archive: DataFrame, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """Star events on each target within its range; bots and repeats kept.

    An equi join on the exact, case-sensitive repo name; the target table is a
    small configuration table, so Spark broadcasts it by its size.
    """
    stars = archive.where(F.col("type") == F.lit(rules.star_type))
    t = targets.select(*TARGET_COLUMNS)
    return stars.join(t, (stars["repo_name"] == t["target_repo"]) & in_target_range()).select(
        "target_repo", *ARCHIVE_COLUMNS
    )


def exclude_bots(
    df: DataFrame, login_col: str = "actor_login", rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """Drop rows with a NULL login or one ending in the literal bot suffix."""
    return df.where(is_human_login(login_col, rules.bot_suffix))


def star_cohort(
    archive: DataFrame, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """Distinct non-bot accounts that starred each target in its range: (target_repo, actor)."""
    stars = exclude_bots(target_star_events(archive, targets, rules), "actor_login", rules)
    return stars.select("target_repo", F.col("actor_login").alias("actor")).distinct()


def cohort_event_rows(
    archive: DataFrame,
    targets: DataFrame,
    rules: ArchiveRules = DEFAULT_ARCHIVE_RULES,
    cohort: DataFrame | None = None,
) -> DataFrame:
    """Every in-range archive row of a cohort member, on any repo, repeats kept.

    A semi join expressed as an equi join on the login against the distinct
    cohort (one row per target and actor), so no row is multiplied beyond one
    copy per target whose cohort holds the actor. AQE turns it into a broadcast
    join when the cohort turns out small, and splits skewed actors otherwise.
    """
    if cohort is None:
        cohort = star_cohort(archive, targets, rules)
    members = cohort.join(targets.select(*TARGET_COLUMNS), "target_repo")
    rows = archive.join(
        members, (archive["actor_login"] == members["actor"]) & in_target_range()
    )
    return rows.select("target_repo", *archive.columns)


def without_payload(archive: DataFrame) -> DataFrame:
    """Archive rows with their event label in place of the payload, by far the widest column to shuffle."""
    return archive.select(*[c for c in ARCHIVE_COLUMNS if c != "payload"], event_label("type", "payload").alias("event"))


def normalize_actions(rows: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES) -> DataFrame:
    """Flatten cohort rows into the actions table.

    Adds the event label, the UTC date and two never-NULL flags: whether the
    row is on the target (exact name) and whether it is a star. Rows that come
    from :func:`without_payload` give actions without one.
    """
    has_payload = "payload" in rows.columns
    return rows.select(
        "target_repo",
        F.col("actor_login").alias("actor"),
        event_label("type", "payload").alias("event") if has_payload else "event",
        utc_date("created_at").alias("date"),
        "created_at",
        F.col("actor_avatar_url").alias("avatar_url"),
        F.col("repo_name").alias("repo"),
        F.col("org_login").alias("org"),
        *(["payload"] if has_payload else []),
        F.coalesce(F.col("repo_name") == F.col("target_repo"), F.lit(False)).alias("is_target_repo"),
        F.coalesce(F.col("type") == F.lit(rules.star_type), F.lit(False)).alias("is_star"),
    )


ACTION_COLUMNS = [
    "actor",
    "event",
    "date",
    "created_at",
    "avatar_url",
    "repo",
    "org",
    "payload",
    "is_target_repo",
    "is_star",
]


def cohort_actions(
    archive: DataFrame, targets: DataFrame, rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
) -> DataFrame:
    """The actions table of every target: (target_repo, actor, event, date, ...)."""
    return normalize_actions(cohort_event_rows(archive, targets, rules), rules)
