"""The throwaway-account rule and the real-versus-raw history on hand-built profiles."""

from __future__ import annotations

import datetime as dt

import pytest

from starsift.operators import history as H
from starsift.operators import profiles as P
from tests.fixtures import at, profile, profiles_df, stars_df

CASES = [
    ("base", {}, 1),
    ("low_counts", dict(followers=1, following=1, public_repos=4), 1),
    ("empty_blog", dict(blog=""), 1),
    ("followers2", dict(followers=2), 0),
    ("following2", dict(following=2), 0),
    ("gists1", dict(public_gists=1), 0),
    ("repos5", dict(public_repos=5), 0),
    ("email_empty", dict(email=""), 0),
    ("bio_empty", dict(bio=""), 0),
    ("blog_x", dict(blog="x"), 0),
    ("blog_space", dict(blog=" "), 0),
    ("hire_false", dict(hireable=False), 0),
    ("hire_true", dict(hireable=True), 0),
    ("created_earlier", dict(created_at=at("2023-02-28", 8)), 0),
    ("updated_later", dict(updated_at=at("2023-03-02", 9)), 0),
    ("followers_null", dict(followers=None), 0),
]


@pytest.fixture(scope="module")
def classified(spark):
    profiles = [profile(name, **change) for name, change, _ in CASES]
    stars = [("t/t", name, at("2023-03-01", 12)) for name, _, _ in CASES]
    # Dates of 2022-01-02 pass the creation condition; all of 2022-01-01 fails.
    for name, day in [("new_enough", "2022-01-02"), ("too_old", "2022-01-01")]:
        profiles.append(profile(name, created_at=at(day, 8), updated_at=at(day, 9)))
        stars.append(("t/t", name, at(day, 12)))
    stars.append(("t/t", "later_star", at("2023-03-02", 12)))
    profiles.append(profile("later_star"))
    stars.append(("t/t", "no_profile", at("2023-03-01", 12)))
    sg = P.stargazers_of(stars_df(spark, stars), spark.createDataFrame([("t/t",)], "repo string"))
    cur = P.current_profiles(profiles_df(spark, profiles))
    return {r.username: r.matches_fake_heuristic for r in P.classify_profiles(P.enrich_stargazers(sg, cur)).collect()}


@pytest.mark.parametrize("name,change,flag", CASES)
def test_condition(classified, name, change, flag):
    assert classified[name] == flag


def test_creation_day_boundary(classified):
    assert classified["new_enough"] == 1
    assert classified["too_old"] == 0


def test_star_day_must_match(classified):
    assert classified["later_star"] == 0


def test_missing_profile_drops_out(classified):
    assert "no_profile" not in classified


def test_latest_snapshot_wins(spark):
    rows = [
        profile("u", followers=0, fetched_at=at("2026-01-02", 1)),
        profile("u", followers=9, fetched_at=at("2026-01-05", 1)),
        profile("u", followers=9, fetched_at=at("2026-01-05", 1)),
    ]
    cur = P.current_profiles(profiles_df(spark, rows)).collect()
    assert len(cur) == 1 and cur[0].followers == 9


def test_star_history(spark):
    rows = []
    days = [("2023-03-01", 1), ("2023-03-01", 0), ("2023-03-01", 0), ("2023-03-02", 1), ("2023-03-02", 1), ("2023-03-04", 0)]
    for i, (d, flag) in enumerate(days):
        rows.append((f"u{i}", dt.date.fromisoformat(d), flag))
    c = spark.createDataFrame(rows, "username string, starred_at date, matches_fake_heuristic int")
    got = [tuple(r) for r in H.star_history(c).orderBy("date").collect()]
    assert got == [
        (dt.date(2023, 3, 1), 3, 2, 3, 2),
        (dt.date(2023, 3, 2), 2, 0, 5, 2),
        (dt.date(2023, 3, 4), 1, 1, 6, 3),
    ]
    real_days = [r.date for r in H.cumulative_stars(H.daily_stars(c)).where("series = 'real'").collect()]
    assert dt.date(2023, 3, 2) not in real_days
    (s,) = H.profile_score(c).collect()
    assert (s.total, s.fake, s.p_fake) == (6, 3, 50.0)
