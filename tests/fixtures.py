"""Small hand-built inputs for the detectors (all accounts and repos are made up)."""

from __future__ import annotations

import datetime as dt

from starsift.schemas import ARCHIVE_EVENTS, REPO_STARS, USER_PROFILES

STAR = '{"action":"started"}'
UTC = dt.timezone.utc


def at(day: str, hour: int = 10) -> dt.datetime:
    d = dt.date.fromisoformat(day)
    return dt.datetime(d.year, d.month, d.day, hour, 0, tzinfo=UTC)


def event(i, type_, actor, repo, day, payload=None, org=None, hour=10, shard=None):
    created = at(day, hour)
    return (
        i,
        type_,
        actor,
        None if actor is None else f"https://avatars.example/{actor}",
        repo,
        org,
        payload if payload is not None else (STAR if type_ == "WatchEvent" else '{"size":1}'),
        created,
        dt.date.fromisoformat(shard) if shard else created.date(),
    )


def main_fixture_rows():
    """Target t/t over 2023: rings, a busy member, low-activity and ordinary accounts."""
    rows = []
    n = iter(range(1, 1000))
    for a in ["r1", "r2", "r3", "r4", "busy"]:
        for repo in ["t/t", "s/a", "s/b"]:
            rows.append(event(next(n), "WatchEvent", a, repo, "2023-03-01"))
    for _ in range(3):
        rows.append(event(next(n), "PushEvent", "busy", "s/a", "2023-03-02"))
    rows.append(event(next(n), "WatchEvent", "low1", "t/t", "2023-03-02"))
    rows.append(event(next(n), "WatchEvent", "low2", "t/t", "2023-03-02"))
    rows.append(event(next(n), "ForkEvent", "low2", "t/t", "2023-03-02", payload="{}"))
    rows.append(event(next(n), "WatchEvent", "three", "t/t", "2023-03-02"))
    for _ in range(2):
        rows.append(event(next(n), "IssuesEvent", "three", "t/t", "2023-03-02", payload='{"action":"opened"}'))
    for a in ["dev1", "dev2"]:
        rows.append(event(next(n), "WatchEvent", a, "t/t", "2023-03-03"))
        rows.append(event(next(n), "PushEvent", a, "d/lib", "2023-03-04", org="d"))
    rows.append(event(next(n), "WatchEvent", "ci[bot]", "t/t", "2023-03-02"))
    rows.append(event(next(n), "WatchEvent", "early", "t/t", "2022-12-31"))
    rows.append(event(next(n), "PushEvent", "early", "s/a", "2023-03-01"))
    rows.append(event(next(n), "WatchEvent", "outsider", "s/a", "2023-03-01"))
    return rows


def archive_df(spark, rows):
    return spark.createDataFrame(rows, ARCHIVE_EVENTS)


PROFILE_FIELDS = [f.name for f in USER_PROFILES.fields]


def profile(login, **change):
    """The base throwaway-looking profile of 2023-03-01, with ``change`` applied."""
    base = dict(
        login=login,
        created_at=at("2023-03-01", 8),
        updated_at=at("2023-03-01", 9),
        bio=None,
        blog=None,
        company=None,
        name=None,
        email=None,
        followers=0,
        following=0,
        location=None,
        hireable=None,
        public_gists=0,
        public_repos=0,
        starred_url=f"https://api.example/users/{login}/starred",
        subscriptions_url=f"https://api.example/users/{login}/subscriptions",
        twitter_username=None,
        url=f"https://api.example/users/{login}",
        raw_data="{}",
        fetched_at=at("2026-01-02", 0),
    )
    base.update(change)
    return tuple(base[f] for f in PROFILE_FIELDS)


def profiles_df(spark, rows):
    return spark.createDataFrame(rows, USER_PROFILES)


def stars_df(spark, rows):
    return spark.createDataFrame(rows, REPO_STARS)
