"""The profile detector as one composed plan, and its end-to-end run."""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.config import DEFAULT_PROFILE_RULES, ProfileRules
from starsift.operators import history as H
from starsift.operators import profiles as P


@dataclass
class ProfileDetector:
    """Relations of the profile detector for the repos in ``repos`` (column ``repo``).

    Every relation carries ``repo``; star lists are used whole (no date range).
    """

    stars: DataFrame
    profiles: DataFrame
    repos: DataFrame
    rules: ProfileRules = DEFAULT_PROFILE_RULES
    _memo: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build):
        if name not in self._memo:
            self._memo[name] = build()
        return self._memo[name]

    def stargazers(self) -> DataFrame:
        return self._get("stargazers", lambda: P.stargazers_of(self.stars, self.repos))

    def current_profiles(self) -> DataFrame:
        return self._get("current", lambda: P.current_profiles(self.profiles))

    def enriched(self) -> DataFrame:
        return self._get("enriched", lambda: P.enrich_stargazers(self.stargazers(), self.current_profiles()))

    def classified(self) -> DataFrame:
        return self._get("classified", lambda: P.classify_profiles(self.enriched(), self.rules))

    def star_history(self) -> DataFrame:
        return self._get("history", lambda: H.star_history(self.classified(), ["repo"]))

    def score(self) -> DataFrame:
        return self._get("score", lambda: H.profile_score(self.classified(), ["repo"]))

    def flagged(self) -> DataFrame:
        return self._get(
            "flagged", lambda: P.flagged_users(self.classified()).select("repo", "username", "starred_at")
        )


@dataclass
class ProfileResult:
    out_dir: str
    classified: DataFrame
    star_history: DataFrame
    score: DataFrame
    flagged: DataFrame
    report_dir: str


def detect_from_profiles(detector: ProfileDetector, out_dir: str) -> ProfileResult:
    """Run the profile detector end to end and store its tables under ``out_dir``.

    Writes the classified stargazers, then derives from that stored table the
    real-versus-raw history, the flagged share and the flagged users. The tables
    replace those of the last run together (read them with ``table_of_set``). The
    history is also exported as a CSV report folder.
    """
    from starsift.sources.sinks import TableSet, export_report

    tables = TableSet(detector.stars.sparkSession, out_dir)
    classified = tables.write("classified_stargazers", detector.classified())
    history = tables.write("star_history", H.star_history(classified, ["repo"]))
    score = tables.write("profile_score", H.profile_score(classified, ["repo"]))
    flagged = tables.write("flagged_users", P.flagged_users(classified).select("repo", "username", "starred_at"))
    tables.complete()
    report = export_report(
        history.orderBy("repo", "date"), os.path.join(out_dir, "real_vs_raw_report")
    )
    return ProfileResult(out_dir, classified, history, score, flagged, report)


def repos_frame(spark, repos: list[str]) -> DataFrame:
    return spark.createDataFrame([(r,) for r in repos], "repo string")


def target_repos(targets: DataFrame) -> DataFrame:
    return targets.select(F.col("target_repo").alias("repo"))


def classify_landed_records(spark: SparkSession, stars_path: str, profiles_path: str, out_dir: str) -> DataFrame:
    """Classify the stargazers of every repo straight from landed API records.

    Writes two tables under ``out_dir``, replacing their last version: ``quarantine``
    with every invalid record and its reason, and ``classified_stargazers`` with one
    row for each repo and login that has a valid profile record, the last one fetched.
    """
    from starsift.session import discard, materialize
    from starsift.sources.api_records import read_profile_records, read_star_records
    from starsift.sources.sinks import replace_table

    stars, profiles = materialize(read_star_records(spark, stars_path)), materialize(read_profile_records(spark, profiles_path))
    valid = F.col("reason").isNull()
    bad_stars = stars.where(~valid).select(F.lit("star").alias("kind"), F.col("user_login").alias("login"), F.lit(None).cast("timestamp").alias("fetched_at"), "record", "reason")
    bad_profiles = profiles.where(~valid).select(F.lit("profile").alias("kind"), "login", "fetched_at", "record", "reason")
    replace_table(bad_stars.unionByName(bad_profiles), os.path.join(out_dir, "quarantine"))
    starred = P.star_table(stars.where(valid)).select("repo", F.col("login").alias("user"), F.col("star_date").alias("date"))
    current = P.current_profiles(profiles.where(valid))
    classified = P.classify_profiles(P.enrich_stargazers(starred, current))
    stored = replace_table(classified, os.path.join(out_dir, "classified_stargazers"))
    discard(stars, profiles)
    return stored
