"""Profile detector: stargazer lists, current profiles and the throwaway-account rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.config import DEFAULT_PROFILE_RULES, ProfileRules
from starsift.functions.columns import utc_date
from starsift.schemas import PROFILE_COLUMNS

PROFILE_URL_PREFIX = "https://github.com/"

ENRICHED_COLUMNS = [
    "username",
    "starred_at",
    "created_at",
    "updated_at",
    "bio",
    "blog",
    "company",
    "name",
    "email",
    "followers",
    "following",
    "location",
    "hireable",
    "public_gists",
    "public_repos",
    "starred_url",
    "subscriptions_url",
    "twitter_username",
    "raw_data",
    "url",
    "user_url",
]

# Names of the ten conditions of the rule, in the rule's order.
CONDITIONS = [
    "followers",
    "following",
    "public_gists",
    "public_repos",
    "created_after",
    "email",
    "bio",
    "blog",
    "same_day",
    "hireable",
]


def star_table(stars: DataFrame) -> DataFrame:
    """One row per (repo, login) of landed star lists: (repo, login, starred_at, star_date).

    Rows equal in repo and login are copies of one star (page overlap), so any
    copy may stand for it; the latest ``starred_at`` is kept.
    """
    return (
        stars.groupBy("repo", F.col("user_login").alias("login"))
        .agg(F.max("starred_at").alias("starred_at"))
        .select("repo", "login", "starred_at", utc_date("starred_at").alias("star_date"))
    )


def stargazers_of(stars: DataFrame, repos: DataFrame) -> DataFrame:
    """Stargazers of each repo in ``repos`` (column ``repo``): (repo, user, date)."""
    picked = stars.join(repos.select("repo").distinct(), "repo", "left_semi")
    return star_table(picked).select("repo", F.col("login").alias("user"), F.col("star_date").alias("date"))


def stargazers_of_repo(stars: DataFrame, repo: str) -> DataFrame:
    """One repo's stargazers as (user, date); the time of day is dropped."""
    picked = stars.where(F.col("repo") == F.lit(repo))
    return star_table(picked).select(F.col("login").alias("user"), F.col("star_date").alias("date"))


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per login: the snapshot with the latest ``fetched_at``.

    A hash aggregation keeping, per login, the whole record with the greatest
    fetch time (rows equal in login and fetch time are identical copies).
    """
    record = F.struct(*[F.col(c) for c in PROFILE_COLUMNS if c != "login"])
    latest = profiles.groupBy("login").agg(F.max_by(record, F.col("fetched_at")).alias("p"))
    return latest.select("login", "p.*")


def enrich_stargazers(stargazers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Stargazers joined to their current profiles on the exact login (inner join).

    ``stargazers`` has (user, date) and optionally repo; ``profiles`` is the
    current-profile table. Stargazers with no profile drop out.
    """
    keep_repo = ["repo"] if "repo" in stargazers.columns else []
    j = stargazers.join(profiles, stargazers["user"] == profiles["login"])
    return j.select(
        *keep_repo,
        F.col("login").alias("username"),
        F.col("date").alias("starred_at"),
        *[c for c in ENRICHED_COLUMNS if c not in ("username", "starred_at", "user_url")],
        F.concat(F.lit(PROFILE_URL_PREFIX), F.col("login")).alias("user_url"),
    )


def profile_conditions(rules: ProfileRules = DEFAULT_PROFILE_RULES) -> dict[str, Column]:
    """The ten conditions as never-NULL boolean columns (a NULL count fails).

    Text is compared untrimmed: ``''`` is empty, ``' '`` is not. Days are UTC.
    """
    def sure(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    created = utc_date("created_at")
    return {
        "followers": sure(F.col("followers") < rules.max_followers),
        "following": sure(F.col("following") < rules.max_following),
        "public_gists": sure(F.col("public_gists") == rules.gists),
        "public_repos": sure(F.col("public_repos") < rules.max_public_repos),
        "created_after": sure(created > F.lit(rules.created_after)),
        "email": F.col("email").isNull(),
        "bio": F.col("bio").isNull(),
        "blog": F.coalesce(F.col("blog"), F.lit("")) == F.lit(""),
        "same_day": sure(
            (F.col("starred_at") == utc_date("updated_at")) & (utc_date("updated_at") == created)
        ),
        "hireable": F.col("hireable").isNull(),
    }


def fake_profile_rule(rules: ProfileRules = DEFAULT_PROFILE_RULES) -> Column:
    conds = list(profile_conditions(rules).values())
    rule = conds[0]
    for c in conds[1:]:
        rule = rule & c
    return rule


def classify_profiles(enriched: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES) -> DataFrame:
    """Adds ``matches_fake_heuristic``: 1 when all ten conditions hold, else 0."""
    return enriched.withColumn(
        "matches_fake_heuristic", F.when(fake_profile_rule(rules), 1).otherwise(0).cast("int")
    )


def real_stargazers(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("matches_fake_heuristic") == 0)


def flagged_users(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("matches_fake_heuristic") == 1)


def condition_counts(classified: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES) -> DataFrame:
    """(condition, passing, total): rows meeting each condition, in the rule's order."""
    conds = profile_conditions(rules)
    agg = classified.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(conds[name]).alias(name) for name in CONDITIONS],
    )
    stack = ", ".join(f"'{name}', `{name}`" for name in CONDITIONS)
    return agg.selectExpr(
        f"stack({len(CONDITIONS)}, {stack}) as (condition, passing)", "total"
    ).select("condition", F.col("passing").cast("long"), F.col("total").cast("long"))


def near_misses(classified: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES) -> DataFrame:
    """Rows failing exactly one condition, with its name in ``failed``."""
    conds = profile_conditions(rules)
    failed = F.filter(
        F.array(*[F.when(~conds[n], F.lit(n)) for n in CONDITIONS]), lambda x: x.isNotNull()
    )
    return (
        classified.withColumn("_failed", failed)
        .where(F.size("_failed") == 1)
        .withColumn("failed", F.col("_failed")[0])
        .drop("_failed")
    )
