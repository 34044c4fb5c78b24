"""The archive detector on a hand-worked fixture: every threshold and trap."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starsift.config import ScanTarget
from starsift.plans.archive_detector import ArchiveDetector
from starsift.sources.tables import targets_frame
from tests.fixtures import archive_df, event, main_fixture_rows

TARGET = ScanTarget("t/t", dt.date(2023, 1, 1), dt.date(2023, 12, 31))


def run(spark, rows, target=TARGET):
    archive = archive_df(spark, rows).where(F.col("day").between(target.start_day, target.end_day))
    return ArchiveDetector(archive, targets_frame(spark, [target]))


@pytest.fixture(scope="module")
def main(spark):
    return run(spark, main_fixture_rows())


def test_actions_and_cohort(main):
    assert main.actions().count() == 28
    assert sorted(r.actor for r in main.cohort().collect()) == sorted(
        ["r1", "r2", "r3", "r4", "busy", "low1", "low2", "three", "dev1", "dev2"]
    )


def test_labels(main):
    got = {r.actor: r.fake_acct for r in main.actor_labels().collect()}
    cluster, low, unknown = "suspected-activity_cluster", "suspected-low_activity", "unknown"
    assert got == {
        "r1": cluster, "r2": cluster, "r3": cluster, "r4": cluster,
        "busy": unknown, "low1": low, "low2": low, "three": unknown, "dev1": unknown, "dev2": unknown,
    }


def test_repo_statistics(main):
    got = {r.repo: (r.n_actors, r.n_actor_overlap, r.p_actor_overlap) for r in main.partner_stats().collect()}
    assert got == {"t/t": (10, 4.0, 0.4), "s/a": (5, 5.0, 1.0), "s/b": (5, 5.0, 1.0), "d/lib": (2, 2.0, 1.0)}
    assert sorted(r.repo for r in main.suspicious_repos().collect()) == ["s/a", "s/b", "t/t"]


def test_repo_overlap_equals_partner_stats(main):
    a = {r.repo: (r.n_actor_overlap, r.p_actor_overlap) for r in main.repo_overlap().collect()}
    b = {r.repo: (r.n_actor_overlap, r.p_actor_overlap) for r in main.partner_stats().collect()}
    assert a == b


def test_actor_repo_overlap_means(main):
    got = {r.actor: r.n_repo_overlap for r in main.actor_overlap().collect()}
    for a in ["r1", "r2", "r3", "r4", "busy"]:
        assert got[a] == pytest.approx(17 / 9)
    for a in ["dev1", "dev2"]:
        assert got[a] == pytest.approx(10 / 9)
    for a in ["low1", "low2", "three"]:
        assert got[a] == pytest.approx(1.0)


def test_score(main):
    (r,) = main.star_stats().collect()
    assert (r.total_users_starring_repo, r.fake_stars, r.fake_stars_activity_cluster,
            r.fake_stars_low_activity, r.real_stars, r.p_fake) == (10, 6, 4, 2, 4, 60.0)


def test_laws(main):
    (r,) = main.star_stats().collect()
    assert r.fake_stars == r.fake_stars_activity_cluster + r.fake_stars_low_activity
    assert r.total_users_starring_repo == r.fake_stars + r.real_stars


def three_pairs(extra_low: int):
    rows, n = [], 0
    for a in ["a1", "a2", "a3"]:
        for repo in ["t/t", "s/a"]:
            n += 1
            rows.append(event(n, "WatchEvent", a, repo, "2023-05-01"))
    for i in range(extra_low):
        n += 1
        rows.append(event(n, "WatchEvent", f"solo{i}", "t/t", "2023-05-02"))
    return rows


def labels_of(d):
    return sorted(r.fake_acct for r in d.actor_labels().collect())


def test_second_branch_of_suspicious_rule(spark):
    d = run(spark, three_pairs(0))
    assert sorted(r.repo for r in d.suspicious_repos().collect()) == ["s/a", "t/t"]
    assert labels_of(d) == ["suspected-activity_cluster"] * 3


def test_diluted_target(spark):
    d = run(spark, three_pairs(4))
    assert sorted(r.repo for r in d.suspicious_repos().collect()) == ["s/a"]
    assert labels_of(d) == ["suspected-low_activity"] * 4 + ["unknown"] * 3


def test_exact_tie_on_share(spark):
    d = run(spark, three_pairs(3))
    assert sorted(r.repo for r in d.suspicious_repos().collect()) == ["s/a", "t/t"]
    assert labels_of(d) == ["suspected-activity_cluster"] * 3 + ["suspected-low_activity"] * 3


def test_no_suspicious_repo(spark):
    rows = [event(1, "WatchEvent", "x", "t/t", "2023-05-01"), event(2, "WatchEvent", "y", "t/t", "2023-05-01")]
    d = run(spark, rows)
    assert d.suspicious_repos().count() == 0
    assert {r.actor: (r.spammy_repo_overlap, r.n_spammy_repo_overlap, r.p_spammy_repo_overlap)
            for r in d.actor_labels().collect()} == {"x": ([], 0, 0.0), "y": ([], 0, 0.0)}
    (s,) = d.star_stats().collect()
    assert s.p_fake == 100.0


@pytest.mark.parametrize("n", [0, 1])
def test_one_actor_or_none(spark, n):
    rows = [event(1, "WatchEvent", "x", "t/t", "2023-05-01")][:n]
    d = run(spark, rows)
    assert d.actor_labels().count() == 0
    (s,) = d.star_stats().collect()
    assert (s.total_users_starring_repo, s.fake_stars, s.real_stars, s.p_fake) == (0, 0, 0, None)


def test_heavy_actor_cutoff(spark):
    rows, n = [], 0
    for actor, k in [("h200", 200), ("h201", 201)]:
        n += 1
        rows.append(event(n, "WatchEvent", actor, "t/t", "2023-05-01"))
        for i in range(k - 1):
            n += 1
            rows.append(event(n, "PushEvent", actor, f"o/r{i}", "2023-05-01"))
    d = run(spark, rows)
    assert [r.actor for r in d.heavy_actors().collect()] == ["h201"]
    light = {r.actor for r in d.light_actions().select("actor").distinct().collect()}
    assert light == {"h200"}
    assert d.actor_labels().count() == 2


def test_duplicates_and_null_repo(spark):
    rows = [event(i, "WatchEvent", "low1", "t/t", "2023-05-01") for i in (1, 1, 1)]
    rows.append(event(9, "WatchEvent", "other", "t/t", "2023-05-01"))
    d = run(spark, rows)
    got = {r.actor: (r.n, r.fake_acct) for r in d.actor_labels().collect()}
    assert got["low1"] == (3, "unknown")
    rows2 = [event(1, "WatchEvent", "low1", "t/t", "2023-05-01"), event(2, "PushEvent", "low1", None, "2023-05-01"),
             event(3, "WatchEvent", "other", "t/t", "2023-05-01")]
    d2 = run(spark, rows2)
    got2 = {r.actor: (r.n, r.n_repos, r.fake_acct) for r in d2.actor_labels().collect()}
    assert got2["low1"] == (2, 1, "suspected-low_activity")
    flags = {(r.repo, r.is_target_repo) for r in d2.actions().collect()}
    assert (None, False) in flags


def test_bot_suffix_and_null_login(spark):
    rows = [event(i + 1, "WatchEvent", a, "t/t", "2023-05-01") for i, a in enumerate(["a[bot]", "robot", "[bot]a", None])]
    d = run(spark, rows)
    assert sorted(r.actor for r in d.cohort().collect()) == ["[bot]a", "robot"]


def test_range_ends(spark):
    t = ScanTarget("t/t", dt.date(2023, 5, 1), dt.date(2023, 5, 31))
    rows = [event(i + 1, "WatchEvent", f"u{i}", "t/t", day) for i, day in
            enumerate(["2023-04-30", "2023-05-01", "2023-05-31", "2023-06-01"])]
    d = run(spark, rows, t)
    assert sorted(r.actor for r in d.cohort().collect()) == ["u1", "u2"]


@pytest.mark.parametrize(
    "payload,label",
    [
        ('{"action":"started"}', 'E"started"'),
        ('{"action":"null"}', 'E"null"'),
        ('{"action":7}', "E7"),
        ('{"action":null}', "E"),
        ("{}", "E"),
        ('{"x":{"action":"a"}}', "E"),
        ("{bad", "E"),
        (None, "E"),
        ('  { "action" : "opened" } ', 'E"opened"'),
    ],
)
def test_event_labels(spark, payload, label):
    from starsift.functions.columns import event_label

    df = spark.createDataFrame([("E", payload)], "type string, payload string")
    assert df.select(event_label("type", "payload")).first()[0] == label


def test_full_sample_equals_exact_score(spark, sf001):
    from starsift.plans import archive_jobs

    exact = {r.target_repo: r for r in archive_jobs.multi_target_scoring(spark, sf001).collect()}
    est = archive_jobs.sampled_star_stats(spark, sf001, fraction=1.0).collect()
    assert len(est) == len(exact)
    for r in est:
        e = exact[r.target_repo]
        assert (r.est_total_users_starring_repo, r.est_fake_stars, r.est_real_stars, r.est_p_fake) == (
            e.total_users_starring_repo, e.fake_stars, e.real_stars, e.p_fake)


def test_sample_is_a_subset_of_the_cohort(spark, sf001):
    from starsift.plans import archive_jobs

    d = archive_jobs.all_targets_detector(spark, sf001, checkpoint=False)
    cohort = d.cohort()
    sample = archive_jobs.sample_cohort(cohort, 0.3, 7)
    n, k = cohort.count(), sample.count()
    assert sample.join(cohort, ["target_repo", "actor"], "left_anti").count() == 0
    assert 0.15 * n < k < 0.45 * n


def test_sampled_accounts_keep_the_labels_of_a_full_run(spark, sf001):
    from starsift.plans import archive_jobs

    labels = archive_jobs.all_targets_detector(spark, sf001).actor_labels()
    want = {}
    for r in archive_jobs.sample_cohort(labels, 0.4, 7).collect():
        total, fake = want.get(r.target_repo, (0, 0))
        want[r.target_repo] = (total + 1, fake + ("suspected" in r.fake_acct))
    assert want
    for r in archive_jobs.sampled_star_stats(spark, sf001, fraction=0.4).collect():
        total, fake = want.get(r.target_repo, (0, 0))
        assert abs(r.est_total_users_starring_repo - total / 0.4) <= 0.5
        assert abs(r.est_fake_stars - fake / 0.4) <= 0.5
