"""Burst campaigns against brute force over made-up stars."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from starsift.config import ArchiveRules
from starsift.operators.campaigns import burst_campaigns
from starsift.schemas import ARCHIVE_EVENTS

MIDNIGHT = dt.datetime(2025, 11, 2)


def brute_force(rows, heavy):
    first, touched = {}, defaultdict(set)
    for _, kind, actor, _, repo, _, _, at, _ in rows:
        if actor is None or actor.endswith("[bot]") or repo is None:
            continue
        touched[actor].add(repo)
        if kind == "WatchEvent":
            first[actor, repo] = min(at, first.get((actor, repo), at))
    links = defaultdict(set)
    for (a, r), t in first.items():
        for (b, s), u in first.items():
            if a == b and r < s and abs((t - u).total_seconds()) <= 3600 and len(touched[a]) <= heavy:
                links[min(t, u).date(), r, s].add(a)
    joined = {k: v for k, v in links.items() if len(v) >= 4}
    out = set()
    for day in {k[0] for k in joined}:
        group = {r: {r} for k in joined if k[0] == day for r in k[1:]}
        for _, r, s in (k for k in joined if k[0] == day):
            both = group[r] | group[s]
            for m in both:
                group[m] = both
        for r, g in group.items():
            accounts = set().union(*(v for (d, x, _), v in joined.items() if d == day and x in g))
            out.add((day, r, min(g), len(g), len(accounts)))
    return out


def event(i, actor, repo, at, kind="WatchEvent"):
    return (i, kind, actor, None, repo, None, None, at, at.date())


@pytest.mark.parametrize("seed", [1, 2])
def test_random_stars_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    rows = []
    for a in range(60):
        name = rng.choice([f"u{a}", f"u{a}", f"u{a}", f"x{a}[bot]", None])
        start = MIDNIGHT + dt.timedelta(seconds=rng.choice([-1800, -1, 0, 40000, 86400 * 2 - 600]))
        for _ in range(rng.randrange(2, 8)):
            at = start + dt.timedelta(seconds=rng.choice([0, 1, 1800, 3599, 3600, 3601, 7200]))
            rows.append(event(len(rows), name, rng.choice(["a/é", "b/1", "B/1", "c/2", "d d/3", "e/4", None]), at, rng.choice(["WatchEvent"] * 4 + ["PushEvent"])))
    rows += rows[:20]
    got = burst_campaigns(spark.createDataFrame(rows, ARCHIVE_EVENTS), ArchiveRules(heavy_repos=5)).collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == brute_force(rows, 5)


def test_an_hour_apart_and_across_midnight(spark):
    late = MIDNIGHT - dt.timedelta(seconds=1)
    rows = [event(i, f"u{i}", "a/1", late) for i in range(4)]
    rows += [event(10 + i, f"u{i}", "b/2", late + dt.timedelta(seconds=3600)) for i in range(4)]
    rows += [event(20 + i, f"u{i}", "c/3", late + dt.timedelta(seconds=7201)) for i in range(4)]
    got = {tuple(r) for r in burst_campaigns(spark.createDataFrame(rows, ARCHIVE_EVENTS)).collect()}
    assert got == {(late.date(), "a/1", "a/1", 2, 4), (late.date(), "b/2", "a/1", 2, 4)}
    three = [r for r in rows if r[2] != "u3"]
    assert burst_campaigns(spark.createDataFrame(three, ARCHIVE_EVENTS)).count() == 0
