"""Named profile-detector jobs: each takes (spark, data_dir) and returns a DataFrame.

Single-target jobs use ``repo`` (by default the flagship target of the bundled
sample data); star lists are used whole, whatever their dates.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.config import DEFAULT_PROFILE_RULES, ProfileRules
from starsift.functions.columns import utc_date
from starsift.operators import history as H
from starsift.operators import profiles as P
from starsift.plans.archive_jobs import DEFAULT_TARGET, all_targets_detector, detector
from starsift.plans.profile_detector import (
    ProfileDetector,
    detect_from_profiles,
    repos_frame,
    target_repos,
)
from starsift.session import job_dir
from starsift.sources.sinks import export_report, read_report, replace_table
from starsift.sources.tables import read_table

DEFAULT_REPO = DEFAULT_TARGET.repo


def profile_detector(
    spark: SparkSession, data_dir: str, repos: list[str] | None = None, rules: ProfileRules = DEFAULT_PROFILE_RULES
) -> ProfileDetector:
    """The profile detector for ``repos`` (default: the flagship target); all listed targets when
    ``repos`` is the string 'scan_targets'."""
    stars = read_table(spark, data_dir, "repo_stars")
    profiles = read_table(spark, data_dir, "user_profiles")
    if repos == "scan_targets":
        frame = target_repos(read_table(spark, data_dir, "scan_targets"))
    else:
        frame = repos_frame(spark, repos or [DEFAULT_REPO])
    return ProfileDetector(stars, profiles, frame, rules)


def stargazers_of_repo(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """One repo's stargazers as (user, date)."""
    return P.stargazers_of_repo(read_table(spark, data_dir, "repo_stars"), repo)


def stargazer_preview(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """The first five stargazers by date with the total count."""
    return H.preview(stargazers_of_repo(spark, data_dir, repo))


def profile_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current typed profile per login, raw record kept as text."""
    cur = P.current_profiles(read_table(spark, data_dir, "user_profiles"))
    return cur.select(
        "login", "created_at", "updated_at", "bio", "blog", "email", "followers", "following",
        "hireable", "public_gists", "public_repos", "raw_data", "fetched_at",
    )


def enriched_stargazers(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Stargazers joined to their current profiles; those with none drop out."""
    return profile_detector(spark, data_dir, [repo]).enriched().select(*P.ENRICHED_COLUMNS)


def classified_stargazers(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Enriched stargazers with the 1/0 throwaway-account flag."""
    return profile_detector(spark, data_dir, [repo]).classified().select(
        *P.ENRICHED_COLUMNS, "matches_fake_heuristic"
    )


def real_stargazers(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Classified stargazers the rule does not flag."""
    return P.real_stargazers(profile_detector(spark, data_dir, [repo]).classified()).select(
        "username", "starred_at"
    )


def flagged_users(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Classified stargazers the rule flags."""
    return P.flagged_users(profile_detector(spark, data_dir, [repo]).classified()).select(
        "username", "starred_at"
    )


def daily_stars(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Stars per day, raw and real series."""
    return H.daily_stars(profile_detector(spark, data_dir, [repo]).classified())


def cumulative_stars(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Running totals of the raw and real daily series."""
    return H.cumulative_stars(daily_stars(spark, data_dir, repo))


def star_history(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Raw and real counts and running totals on one date axis."""
    return H.star_history(profile_detector(spark, data_dir, [repo]).classified())


def profile_fake_score(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Share of profiled stargazers the rule flags."""
    return H.profile_score(profile_detector(spark, data_dir, [repo]).classified())


def profile_condition_counts(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """How many classified stargazers pass each of the ten conditions."""
    return P.condition_counts(profile_detector(spark, data_dir, [repo]).classified())


def profile_near_misses(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Stargazers failing exactly one condition, and which."""
    return P.near_misses(profile_detector(spark, data_dir, [repo]).classified()).select(
        "username", "starred_at", "failed"
    )


def stargazers_missing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stargazers (of every listed repo) with no profile snapshot at all."""
    stars = P.star_table(read_table(spark, data_dir, "repo_stars"))
    logins = read_table(spark, data_dir, "user_profiles").select("login")
    return stars.join(logins, "login", "left_anti").select("repo", "login", "star_date")


def target_star_history_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real-versus-raw history of every listed target, totals running per target."""
    h = profile_detector(spark, data_dir, "scan_targets").star_history()
    return h.select(F.col("repo").alias("target_repo"), "date", "raw_count", "real_count", "raw_total", "real_total")


def multi_target_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged share of every listed target; targets with no profiled stargazer get 0, 0, NULL."""
    d = profile_detector(spark, data_dir, "scan_targets")
    s = d.score()
    j = d.repos.join(s, "repo", "left")
    z = F.lit(0).cast("long")
    total = F.coalesce(F.col("total"), z)
    fake = F.coalesce(F.col("fake"), z)
    return j.select(
        F.col("repo").alias("target_repo"),
        total.alias("total"),
        fake.alias("fake"),
        (F.try_divide(fake, total) * 100.0).cast("double").alias("p_fake"),
    )


def flagged_share_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed target and week (Monday start): stars, flagged and percent flagged."""
    c = profile_detector(spark, data_dir, "scan_targets").classified()
    # The first Monday after the day a week earlier is the Monday on or before the star.
    week = F.next_day(F.date_sub(F.col("starred_at"), 7), "Mon")
    g = c.groupBy(F.col("repo").alias("target_repo"), week.alias("week_start")).agg(
        F.count(F.lit(1)).cast("long").alias("stars"),
        F.count_if(F.col("matches_fake_heuristic") == 1).cast("long").alias("flagged"),
    )
    return g.withColumn("p_flagged", (F.col("flagged") / F.col("stars") * 100.0).cast("double"))


def profile_flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starred (repo, login) whose flag differs between the earliest and latest snapshot."""
    profiles = read_table(spark, data_dir, "user_profiles")
    record = F.struct(*[F.col(c) for c in profiles.columns if c != "login"])
    snaps = (
        profiles.groupBy("login")
        .agg(
            F.count_distinct("fetched_at").alias("fetches"),
            F.min_by(record, "fetched_at").alias("first"),
            F.max_by(record, "fetched_at").alias("last"),
        )
        .where(F.col("fetches") >= 2)
    )
    stars = P.star_table(read_table(spark, data_dir, "repo_stars")).select(
        "repo", "login", F.col("star_date").alias("starred_at")
    )
    j = stars.join(snaps, "login")
    rule = P.fake_profile_rule()

    def flag(which: str):
        fields = [c for c in profiles.columns if c != "login"]
        view = j.select("repo", "login", "starred_at", *[F.col(f"{which}.{c}").alias(c) for c in fields])
        return view.select("repo", "login", F.when(rule, 1).otherwise(0).cast("int").alias(f"{which}_flag"))

    both = flag("first").join(flag("last"), ["repo", "login"])
    return both.where(F.col("first_flag") != F.col("last_flag"))


def profile_detector_run(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Classify the target's stargazers end to end, storing every table and the report."""
    out = job_dir(spark, "profile_detector_run", data_dir, repo)
    result = detect_from_profiles(profile_detector(spark, data_dir, [repo]), out)
    return result.classified.select("username", "starred_at", "created_at", "updated_at", "matches_fake_heuristic")


REPORT_SCHEMA = "date date, raw_count bigint, real_count bigint, raw_total bigint, real_total bigint"


def real_vs_raw_report_export(spark: SparkSession, data_dir: str, repo: str = DEFAULT_REPO) -> DataFrame:
    """Export the real-versus-raw history as a CSV folder with a header; returns the rows read back."""
    out = job_dir(spark, "real_vs_raw_report_export", data_dir, repo)
    hist = H.sort_by_date(star_history(spark, data_dir, repo))
    path = export_report(hist, os.path.join(out, "report"))
    return read_report(spark, path, REPORT_SCHEMA)


def stargazer_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed star lists into one clean star table, replacing the old one."""
    out = job_dir(spark, "stargazer_list_load", data_dir)
    return replace_table(P.star_table(read_table(spark, data_dir, "repo_stars")), os.path.join(out, "stars"))


def profile_snapshot_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all profile snapshots into the current-profile table (newest fetch wins)."""
    from starsift.operators.merge import upsert_latest

    out = job_dir(spark, "profile_snapshot_merge", data_dir)
    merged = upsert_latest(
        spark, read_table(spark, data_dir, "user_profiles"), os.path.join(out, "current_profiles"),
        key="login", order="fetched_at",
    )
    return merged.select("login", "created_at", "updated_at", "followers", "fetched_at", "raw_data")


# the two detectors side by side


def detector_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per login labelled by either detector: archive label, profile flag and whether they agree."""
    labels = detector(spark, data_dir).actor_labels().select(F.col("actor").alias("login"), "fake_acct")
    flags = profile_detector(spark, data_dir).classified().select(
        F.col("username").alias("login"), "matches_fake_heuristic"
    )
    j = labels.join(flags, "login", "full_outer")
    agree = F.when(
        F.col("fake_acct").isNotNull() & F.col("matches_fake_heuristic").isNotNull(),
        F.col("fake_acct").contains("suspected") == (F.col("matches_fake_heuristic") == 1),
    )
    return j.select("login", "fake_acct", "matches_fake_heuristic", agree.alias("agree"))


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """(login, is_fake): each login's verdict with the latest review time."""
    return reviews.groupBy("login").agg(
        F.max_by(F.col("verdict"), F.col("reviewed_at")).alias("verdict")
    ).select("login", (F.col("verdict") == "fake").alias("is_fake"))


def detector_review_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision and recall of each detector against review verdicts."""
    truth = latest_verdicts(read_table(spark, data_dir, "reviewed_accounts"))
    archive = detector(spark, data_dir).actor_labels().select(
        F.lit("archive").alias("detector"), F.col("actor").alias("login"),
        F.col("fake_acct").contains("suspected").alias("positive"),
    )
    profile = profile_detector(spark, data_dir).classified().select(
        F.lit("profile").alias("detector"), F.col("username").alias("login"),
        (F.col("matches_fake_heuristic") == 1).alias("positive"),
    )
    both = archive.unionByName(profile).join(truth, "login")
    pos, fake = F.col("positive"), F.col("is_fake")
    g = both.groupBy("detector").agg(
        F.count_if(pos & fake).cast("long").alias("tp"),
        F.count_if(pos & ~fake).cast("long").alias("fp"),
        F.count_if(~pos & fake).cast("long").alias("fn"),
        F.count_if(~pos & ~fake).cast("long").alias("tn"),
    )
    names = spark.createDataFrame([("archive",), ("profile",)], "detector string")
    z = F.lit(0).cast("long")
    j = names.join(g, "detector", "left").select(
        "detector", *[F.coalesce(F.col(c), z).alias(c) for c in ("tp", "fp", "fn", "tn")]
    )
    return j.select(
        "*",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
    )


def target_trust_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed target: known stargazers, those that each detector suspects, and how many of these are gone.

    Writes the report and the list of suspected accounts with the detectors that
    suspect them. An account that one detector doesn't know has the other's verdict.
    """
    by_archive = all_targets_detector(spark, data_dir).actor_labels().select(
        "target_repo", F.col("actor").alias("login"), F.col("fake_acct").contains("suspected").alias("by_archive")
    )
    by_profile = profile_detector(spark, data_dir, "scan_targets").classified().select(
        F.col("repo").alias("target_repo"), F.col("username").alias("login"), (F.col("matches_fake_heuristic") == 1).alias("by_profile")
    )
    key = ["target_repo", "login"]
    listed = P.star_table(read_table(spark, data_dir, "repo_stars")).select(F.col("repo").alias("target_repo"), "login", F.lit(True).alias("listed"))
    known = by_archive.join(by_profile, key, "full_outer").join(listed, key, "left")
    flags = {c: F.coalesce(c, F.lit(False)) for c in ("by_archive", "by_profile", "listed")}
    out = job_dir(spark, "target_trust_report", data_dir)
    accounts = replace_table(known.select(*key, *[v.alias(c) for c, v in flags.items()]), os.path.join(out, "accounts"))
    a, p = F.col("by_archive"), F.col("by_profile")
    replace_table(accounts.where(a | p), os.path.join(out, "suspected_accounts"))
    counts = {"accounts": F.lit(True), "by_archive": a, "by_profile": p, "by_both": a & p, "by_either": a | p, "gone": (a | p) & ~F.col("listed")}
    counted = accounts.groupBy("target_repo").agg(*[F.count_if(c).alias(f"n_{name}") for name, c in counts.items()])
    targets = read_table(spark, data_dir, "scan_targets").select("target_repo").join(counted, "target_repo", "left")
    n = {name: F.coalesce(f"n_{name}", F.lit(0)).cast("long") for name in counts}
    share = (F.try_divide(n["by_either"], n["accounts"]) * 100.0).cast("double").alias("p_suspected")
    columns = [n[name].alias(name) for name in ("accounts", "by_archive", "by_profile", "by_both", "by_either")]
    return replace_table(targets.select("target_repo", *columns, share, n["gone"].alias("gone")), os.path.join(out, "report"))
