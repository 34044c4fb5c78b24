"""Landed API records: every field check, and classification from raw files."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from starsift.plans.profile_detector import classify_landed_records
from starsift.sources.api_records import parse_profiles
from starsift.sources.sinks import current_table

# All records below are made up for these tests.
GOOD = {
    "login": "a", "created_at": "2025-11-02T03:04:05Z", "updated_at": "2025-11-02T09:00:00Z", "bio": None, "blog": "", "email": None,
    "followers": 1, "following": 0, "public_gists": 0, "public_repos": 4, "hireable": None, "company": 7, "extra": [1, {"b": 2}],
}
ABSENT = object()


def record(**change):
    return json.dumps({k: v for k, v in (GOOD | change).items() if v is not ABSENT})


TEXT_FIELDS, COUNT_FIELDS = ["bio", "blog", "email"], ["followers", "following", "public_gists", "public_repos"]
CASES = [(record(), None), (record(followers=2**63 - 1), None), (record(followers=-3), None)]
CASES += [(t, "not_an_object") for t in (None, "", "null", "[]", "5", '"x"', record() + " x", record() + record(), record()[:-1], "{")]
for name in ("created_at", "updated_at"):
    wrong = [ABSENT, None, 5, "", "2025-11-02", "2025-11-02 03:04:05Z", "2025-11-02T03:04:05", "2025-02-30T00:00:00Z", "2025-11-02T03:04:05Z\n", "2025-11-02T03:04:05+00:00"]
    CASES += [(record(**{name: v}), f"bad_{name}") for v in wrong]
for name in TEXT_FIELDS:
    CASES += [(record(**{name: v}), None) for v in (ABSENT, None, "", " ", "text é", "5")]
    CASES += [(record(**{name: v}), f"bad_{name}") for v in (5, True, ["x"], {"x": 1})]
for name in COUNT_FIELDS:
    CASES += [(record(**{name: v}), None) for v in (ABSENT, None, 0, 12)]
    CASES += [(record(**{name: v}), f"bad_{name}") for v in ("3", "", 1.5, True, [1], 2**63)]
CASES += [(record(hireable=v), None) for v in (ABSENT, None, True, False)]
CASES += [(record(hireable=v), "bad_hireable") for v in ("true", 1, "", [])]


def test_every_field_is_checked_and_typed(spark):
    now = dt.datetime(2026, 1, 1)
    rows = [(str(i), now, raw) for i, (raw, _) in enumerate(CASES)]
    got = {int(r.login): r for r in parse_profiles(spark.createDataFrame(rows, "login string, fetched_at timestamp, raw_data string")).collect()}
    for i, (raw, reason) in enumerate(CASES):
        assert got[i].reason == reason, raw
        if reason is None:
            want = json.loads(raw)
            for name in [*TEXT_FIELDS, *COUNT_FIELDS, "hireable"]:
                assert got[i][name] == want.get(name) and type(got[i][name]) is type(want.get(name)), (name, raw)
            assert got[i].created_at == dt.datetime(2025, 11, 2, 3, 4, 5)
            assert got[i].raw_data == raw


def write(folder, lines):
    os.makedirs(folder)
    with open(os.path.join(folder, "part.json"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines))
    return str(folder)


@pytest.fixture
def landed(tmp_path):
    def star(repo, login, at="2025-11-02T10:00:00Z"):
        return json.dumps({"repo": repo, "user": {"login": login, "id": 1}, "starred_at": at})

    def profile(login, fetched, raw):
        return json.dumps({"login": login, "fetched_at": fetched, "raw_data": raw})

    early, late = "2026-01-02T00:00:00Z", "2026-01-03T00:00:00Z"
    stars = [star("o/r", "a"), star("o/r", "a"), star("o/s", "a", "2025-11-03T00:00:00Z"), star("o/r", "b"), star("o/r", "c"), star("o/r", "A")]
    stars += ["{broken", json.dumps({"repo": "o/r", "starred_at": early}), star(None, "a"), star("o/r", "a", None)]
    profiles = [profile("a", early, record(followers=50)), profile("a", late, record()), profile("a", late, record())]
    profiles += [profile("b", early, record(bio="")), profile("b", late, record(bio=3)), profile("c", late, None), "{broken", profile(None, late, record())]
    return write(tmp_path / "stars", stars), write(tmp_path / "profiles", profiles), str(tmp_path / "out")


def test_classified_from_files(spark, landed):
    for _ in range(2):  # a second run replaces the tables
        found = classify_landed_records(spark, *landed).select("repo", "username", "starred_at", "followers", "bio", "matches_fake_heuristic")
        day = dt.date(2025, 11, 2)
        assert sorted(map(tuple, found.collect())) == [
            ("o/r", "a", day, 1, None, 1), ("o/r", "b", day, 1, "", 0), ("o/s", "a", dt.date(2025, 11, 3), 1, None, 0),
        ]
        bad = current_table(spark, os.path.join(landed[2], "quarantine")).select("kind", "login", "reason").collect()
        assert sorted(map(str, map(tuple, bad))) == sorted(map(str, [
            ("star", None, "broken_record"), ("star", None, "no_login"), ("star", "a", "no_repo"), ("star", "a", "no_time"),
            ("profile", "b", "bad_bio"), ("profile", "c", "not_an_object"), ("profile", None, "broken_record"), ("profile", None, "no_login"),
        ]))
