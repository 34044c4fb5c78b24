"""A learned fake-account score from hand-reviewed stargazers (Spark ML).

Features come only from a login's current profile and its rows in the star
lists; labels are the latest review verdict per login. Training and scoring
are distributed Spark ML stages (vector assembly, scaling, logistic
regression). The reviewed logins are put in order of a seeded hash and the first
fifth, rounded up, is held out, so the same inputs and seed always give the same
split and the same scores.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.config import DEFAULT_PROFILE_RULES, ProfileRules
from starsift.functions.columns import utc_date
from starsift.operators import profiles as P
from starsift.session import materialize

NUMERIC = ["followers", "following", "public_gists", "public_repos"]
TEXT = ["bio", "blog", "company", "name", "email", "location", "twitter_username"]


def profile_features(current: DataFrame, stars: DataFrame) -> DataFrame:
    """Per login of ``current``: numeric feature columns (all doubles, never NULL)."""
    per_login = P.star_table(stars).groupBy("login").agg(
        F.count(F.lit(1)).alias("n_starred"),
        F.min("star_date").alias("first_star"),
    )
    j = current.join(per_login, "login", "left")
    created, updated = utc_date("created_at"), utc_date("updated_at")
    cols = [F.col("login")]
    for c in NUMERIC:
        cols.append(F.log1p(F.coalesce(F.col(c), F.lit(0)).cast("double")).alias(f"log_{c}"))
        cols.append(F.col(c).isNull().cast("double").alias(f"null_{c}"))
    for c in TEXT:
        cols.append(F.col(c).isNull().cast("double").alias(f"null_{c}"))
        cols.append(F.coalesce(F.col(c) == "", F.lit(False)).cast("double").alias(f"empty_{c}"))
    cols += [
        F.col("hireable").isNull().cast("double").alias("null_hireable"),
        F.coalesce(F.col("hireable"), F.lit(False)).cast("double").alias("hireable_true"),
        F.log1p(F.coalesce(F.col("n_starred"), F.lit(0)).cast("double")).alias("log_starred"),
        (created == updated).cast("double").alias("updated_on_creation_day"),
        F.coalesce(F.col("first_star") == created, F.lit(False)).cast("double").alias("starred_on_creation_day"),
        F.log1p(F.greatest(F.datediff(updated, created), F.lit(0)).cast("double")).alias("log_active_days"),
        F.log1p(
            F.greatest(F.coalesce(F.datediff(F.col("first_star"), created), F.lit(0)), F.lit(0)).cast("double")
        ).alias("log_days_to_first_star"),
        (F.year(created) - 2000).cast("double").alias("created_year"),
    ]
    return j.select(*cols)


def feature_columns(features: DataFrame) -> list[str]:
    return [c for c in features.columns if c != "login"]


def latest_labels(reviews: DataFrame) -> DataFrame:
    """(login, label): 1.0 when the latest verdict is 'fake', else 0.0."""
    latest = reviews.groupBy("login").agg(F.max_by("verdict", "reviewed_at").alias("verdict"))
    return latest.select("login", (F.col("verdict") == "fake").cast("double").alias("label"))


def holdout_flag(labelled: DataFrame, seed: int = 42, share: float = 0.2) -> F.Column:
    """True for the held-out logins: the first ``share`` of ``labelled``, rounded up, by a seeded hash."""
    place = F.xxhash64(F.lit(seed), F.col("login"))
    held_out = math.ceil(labelled.count() * share)
    if not held_out:
        return F.lit(False)
    return place <= labelled.select(place.alias("place")).orderBy("place").offset(held_out - 1).first().place


def fit_fake_model(train: DataFrame, cols: list[str], reg: float = 0.1):
    """Fit scaler and logistic regression on (features..., label)."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw_features"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=200),
        ]
    )
    return pipe.fit(train)


def score(model, features: DataFrame) -> DataFrame:
    """(login, p_fake, predicted) for every row of ``features``."""
    out = model.transform(features)
    p = vector_to_array(F.col("probability"))[1]
    return out.select("login", p.cast("double").alias("p_fake"), (p >= 0.5).cast("int").alias("predicted"))


def train_and_score(current: DataFrame, stars: DataFrame, reviews: DataFrame, seed: int = 42):
    """Train on reviewed logins outside the held-out fifth; score every profiled login.

    Returns (scores, held-out accuracy). With no login left to train on, every
    score is 0.5 and there is no accuracy.
    """
    feats = materialize(profile_features(current, stars))
    cols = feature_columns(feats)
    labelled = feats.join(latest_labels(reviews), "login")
    held_out = holdout_flag(labelled, seed)
    train, test = labelled.where(~held_out), labelled.where(held_out)
    if train.isEmpty():
        return feats.select("login", F.lit(0.5).alias("p_fake"), F.lit(1).alias("predicted")), None
    model = fit_fake_model(train, cols)
    scored_test = score(model, test.drop("label")).join(test.select("login", "label"), "login")
    acc = scored_test.agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]
    return score(model, feats), acc


# Cut-offs of the profile rule that can be re-fitted, with the direction in
# which a profile passes: "le" passes at or below the cut-off, "gt" above it.
FITTABLE = [
    ("followers", "followers", "le"),
    ("following", "following", "le"),
    ("public_gists", "public_gists", "le"),
    ("public_repos", "public_repos", "le"),
    ("created_after", "created_day", "gt"),
]


def rule_fit(classified_reviewed: DataFrame, rules: ProfileRules = DEFAULT_PROFILE_RULES) -> DataFrame:
    """Sweep each fittable cut-off of the profile rule against review verdicts.

    ``classified_reviewed`` has one row per reviewed stargazer with ``label``,
    the rule's inputs and ``starred_at``. For each condition the other nine
    stay at their defaults and every observed value is tried as the cut-off;
    confusion counts are running sums over per-value counts (one window over a
    condition's distinct values, no grid join). ``best`` marks the cut-off with
    the highest F1 per condition (ties: the cut-off closest to the default).
    """
    conds = P.profile_conditions(rules)
    rows = classified_reviewed.select(
        "label",
        *[F.col(c).cast("long").alias(c) for c in ("followers", "following", "public_gists", "public_repos")],
        F.unix_date(utc_date("created_at")).cast("long").alias("created_day"),
        *[conds[n].alias(f"c_{n}") for n in P.CONDITIONS],
    )
    positives = rows.select(F.sum("label")).scalar()
    defaults = {
        "followers": rules.max_followers - 1,
        "following": rules.max_following - 1,
        "public_gists": rules.gists,
        "public_repos": rules.max_public_repos - 1,
        "created_after": None,
    }
    parts = []
    for name, value, direction in FITTABLE:
        others = [F.col(f"c_{n}") for n in P.CONDITIONS if n != name]
        ok = others[0]
        for c in others[1:]:
            ok = ok & c
        per = (
            rows.where(F.col(value).isNotNull())
            .groupBy(F.col(value).alias("v"))
            .agg(
                F.sum(F.when(ok, F.col("label")).otherwise(0)).alias("p"),
                F.sum(F.when(ok, 1 - F.col("label")).otherwise(0)).alias("n"),
            )
        )
        order = F.col("v").asc() if direction == "le" else F.col("v").desc()
        w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        default = defaults[name]
        if default is None:
            default = (F.unix_date(F.lit(rules.created_after)) + 1).cast("long")
        else:
            default = F.lit(default).cast("long")
        cutoff = (
            F.col("v").cast("string")
            if direction == "le"
            else F.date_from_unix_date(F.col("v").cast("int")).cast("string")
        )
        parts.append(
            per.select(
                F.lit(name).alias("condition"),
                F.lit("at most" if direction == "le" else "on or after").alias("passes"),
                cutoff.alias("cutoff"),
                F.abs(F.col("v") - default).alias("distance"),
                F.sum("p").over(w).cast("long").alias("tp"),
                F.sum("n").over(w).cast("long").alias("fp"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("fn", (positives - F.col("tp")).cast("long"))
    out = out.select(
        "*",
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double").alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double").alias("recall"),
        F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn")).cast("double").alias("f1"),
    )
    rank = Window.partitionBy("condition").orderBy(F.desc_nulls_last("f1"), F.asc("distance"))
    return out.withColumn("best", F.row_number().over(rank) == 1).drop("distance")
