"""The learned score: held-out accuracy, determinism and full coverage of profiles."""

from __future__ import annotations

import os

from starsift.operators import learn as ML
from starsift.operators import profiles as P
from starsift.plans import learn_jobs
from starsift.sources.tables import read_table
from tests.conftest import sf_dir


def test_held_out_accuracy_and_determinism(spark):
    d = sf_dir("sf0.1")
    current = P.current_profiles(read_table(spark, d, "user_profiles"))
    stars, reviews = read_table(spark, d, "repo_stars"), read_table(spark, d, "reviewed_accounts")
    scores, acc = ML.train_and_score(current, stars, reviews, seed=42)
    assert acc >= 0.9
    again, acc2 = ML.train_and_score(current, stars, reviews, seed=42)
    assert acc2 == acc
    a = {r.login: r.p_fake for r in scores.collect()}
    b = {r.login: r.p_fake for r in again.collect()}
    assert a == b
    assert len(a) == current.count()
    assert all(0.0 <= p <= 1.0 for p in a.values())


def test_rule_fit_marks_one_best_per_condition(spark, sf001):
    fit = learn_jobs.profile_rule_fit(spark, sf001)
    best = fit.where("best").collect()
    assert sorted(r.condition for r in best) == sorted(c for c, *_ in ML.FITTABLE)


def test_a_fifth_is_held_out_at_every_size(spark):
    for n in (0, 1, 2, 5, 21, 100):
        logins = spark.createDataFrame([(f"user{i}",) for i in range(n)], "login string")
        assert logins.where(ML.holdout_flag(logins)).count() == -(-n // 5)


def test_scores_without_enough_reviews(spark, sf0001):
    current = P.current_profiles(read_table(spark, sf0001, "user_profiles"))
    stars, reviews = read_table(spark, sf0001, "repo_stars"), read_table(spark, sf0001, "reviewed_accounts")
    scores, accuracy = ML.train_and_score(current, stars, reviews.limit(0))
    assert accuracy is None
    assert {(r.p_fake, r.predicted) for r in scores.collect()} == {(0.5, 1)}
    assert scores.count() == current.count()
