"""Queries without reference SQL, checked against brute-force versions at sf0.01."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest
from pyspark.sql import functions as F

from starsift.config import DEFAULT_ARCHIVE_RULES, ScanTarget
from starsift.operators.labels import STAR_STATS_COLUMNS
from starsift.plans import archive_jobs, profile_jobs
from starsift.sources.sinks import table_of_set
from tests.fixtures import at, profile, profiles_df, stars_df
from tests.test_graph_and_sketches import union_find

TARGET = archive_jobs.DEFAULT_TARGET


def score_tuple(row):
    return tuple(row[c] for c in STAR_STATS_COLUMNS)


def test_monthly_scores_equal_per_month_runs(spark, sf001):
    got = {r.month: score_tuple(r) for r in archive_jobs.monthly_star_stats(spark, sf001).collect()}
    assert sorted(got) == [dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1)]
    ends = {10: 31, 11: 30, 12: 31}
    for month, score in got.items():
        t = ScanTarget(TARGET.repo, month, month.replace(day=ends[month.month]))
        (want,) = archive_jobs.archive_star_stats(spark, sf001, t).collect()
        assert score == score_tuple(want)


def test_threshold_grid_equals_rescored_runs(spark, sf001):
    grid = {(r.min_shared, r.min_share): score_tuple(r) for r in archive_jobs.threshold_sensitivity(spark, sf001).collect()}
    assert len(grid) == 9
    d = archive_jobs.detector(spark, sf001)
    for (ms, sh), score in grid.items():
        rules = dataclasses.replace(DEFAULT_ARCHIVE_RULES, suspicious_min_shared=float(ms), cluster_min_share=sh)
        (want,) = d.with_rules(rules).star_stats().collect()
        assert score == score_tuple(want), (ms, sh)


def test_approx_cohort_sizes_within_bounds(spark, sf001):
    est = {r.target_repo: r.est_cohort for r in archive_jobs.approx_cohort_sizes(spark, sf001).collect()}
    exact = {
        r.target_repo: r.cohort for r in archive_jobs.cohort_sizes_by_target(spark, sf001).collect()
    }
    assert set(est) == set(exact)
    for t, n in exact.items():
        assert abs(est[t] - n) <= 0.02 * n
        if n == 0:
            assert est[t] == 0


def test_approx_repo_reach_within_bounds(spark, sf001):
    est = {r.repo: r.est_actors for r in archive_jobs.approx_repo_reach(spark, sf001).collect()}
    exact = {r.repo: r.n_actors for r in archive_jobs.repo_activity(spark, sf001).collect()}
    assert set(est) == set(exact)
    for repo, n in exact.items():
        assert abs(est[repo] - n) <= 0.05 * n
        if n < 50:
            assert est[repo] == n


def test_campaigns_and_rings_match_union_find(spark, sf001):
    d = archive_jobs.detector(spark, sf001)
    sus = {r.repo for r in d.suspicious_repos().collect() if r.repo != TARGET.repo}
    pairs = [(r.repo, r.repo2) for r in d.pair_counts().collect() if r.repo in sus and r.repo2 in sus]
    comp = union_find(sorted(sus), pairs)
    got = {r.repo: (r.campaign, r.size) for r in archive_jobs.suspicious_repo_campaigns(spark, sf001).collect()}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {n: (c, sizes[c]) for n, c in comp.items()}

    labels = [r for r in d.actor_labels().collect() if r.fake_acct == "suspected-activity_cluster"]
    nodes = [("a", r.actor) for r in labels]
    edges = [(("a", r.actor), ("r", repo)) for r in labels for repo in r.spammy_repo_overlap if repo != TARGET.repo]
    nodes += sorted({e[1] for e in edges})
    comp = union_find(nodes, edges)
    members = {}
    for n, c in comp.items():
        members.setdefault(c, []).append(n)
    want = {}
    for group in members.values():
        actors = sorted(name for kind, name in group if kind == "a")
        repos = [name for kind, name in group if kind == "r"]
        for a in actors:
            want[a] = (actors[0], len(actors), len(repos))
    got = {r.actor: (r.ring, r.ring_size, r.ring_repos) for r in archive_jobs.ring_actor_groups(spark, sf001).collect()}
    assert got == want


def test_detector_agreement_is_a_full_outer_match(spark, sf001):
    labels = {r.actor: r.fake_acct for r in archive_jobs.actor_labels(spark, sf001).collect()}
    flags = {r.username: r.matches_fake_heuristic for r in profile_jobs.classified_stargazers(spark, sf001).collect()}
    got = {r.login: (r.fake_acct, r.matches_fake_heuristic, r.agree) for r in profile_jobs.detector_agreement(spark, sf001).collect()}
    assert set(got) == set(labels) | set(flags)
    for login, (label, flag, agree) in got.items():
        assert label == labels.get(login) and flag == flags.get(login)
        if label is None or flag is None:
            assert agree is None
        else:
            assert agree == (("suspected" in label) == (flag == 1))


def test_profile_flag_changes_on_snapshots(spark, tmp_path):
    # Made-up accounts: 'grew' gains followers in its later snapshot, 'same' does not change.
    snaps = [
        profile("grew", fetched_at=at("2026-01-02", 1)),
        profile("grew", followers=50, fetched_at=at("2026-01-05", 1)),
        profile("same", fetched_at=at("2026-01-02", 1)),
        profile("same", fetched_at=at("2026-01-06", 1)),
        profile("once"),
    ]
    stars = [("t/t", "grew", at("2023-03-01", 12)), ("t/t", "same", at("2023-03-01", 12)), ("t/t", "once", at("2023-03-01", 12))]
    folder = str(tmp_path)
    profiles_df(spark, snaps).write.parquet(f"{folder}/user_profiles.parquet")
    stars_df(spark, stars).write.parquet(f"{folder}/repo_stars.parquet")
    got = [tuple(r) for r in profile_jobs.profile_flag_changes(spark, folder).collect()]
    assert got == [("t/t", "grew", 1, 0)]


def test_review_accuracy_matches_brute_force(spark, sf001):
    from starsift.sources.tables import read_table

    latest = {}
    for r in read_table(spark, sf001, "reviewed_accounts").collect():
        if r.login not in latest or r.reviewed_at > latest[r.login][0]:
            latest[r.login] = (r.reviewed_at, r.verdict == "fake")
    truth = {k: v[1] for k, v in latest.items()}
    calls = {
        "archive": {r.actor: "suspected" in r.fake_acct for r in archive_jobs.actor_labels(spark, sf001).collect()},
        "profile": {r.username: r.matches_fake_heuristic == 1 for r in profile_jobs.classified_stargazers(spark, sf001).collect()},
    }
    got = {r.detector: r for r in profile_jobs.detector_review_accuracy(spark, sf001).collect()}
    assert set(got) == {"archive", "profile"}
    for name, positive in calls.items():
        pairs = [(positive[k], truth[k]) for k in positive if k in truth]
        tp = sum(p and t for p, t in pairs)
        fp = sum(p and not t for p, t in pairs)
        fn = sum(t and not p for p, t in pairs)
        tn = sum(not p and not t for p, t in pairs)
        r = got[name]
        assert (r.tp, r.fp, r.fn, r.tn) == (tp, fp, fn, tn)
        assert r.precision == (tp / (tp + fp) if tp + fp else None)
        assert r.recall == (tp / (tp + fn) if tp + fn else None)


def test_pipeline_run_writes_tables_and_views_and_repeats(spark, sf001):
    from starsift.session import job_dir

    first = [tuple(r) for r in archive_jobs.archive_detector_run(spark, sf001).collect()]
    out = job_dir(spark, "archive_detector_run", sf001, TARGET)
    tables = {}
    for name in ("actions", "actor_summary", "repo_summary", "star_stats"):
        tables[name] = sorted(map(repr, table_of_set(spark, out, name).collect()))
    for view in ("actor_overlap", "repo_overlap", "suspicious_repos"):
        assert spark.table(view).count() > 0
    second = [tuple(r) for r in archive_jobs.archive_detector_run(spark, sf001).collect()]
    assert first == second
    for name, rows in tables.items():
        assert sorted(map(repr, table_of_set(spark, out, name).collect())) == rows, name


def test_profile_run_writes_tables_and_report(spark, sf001):
    import glob
    import os

    from starsift.session import job_dir

    classified = profile_jobs.profile_detector_run(spark, sf001)
    n = classified.count()
    out = job_dir(spark, "profile_detector_run", sf001, TARGET.repo)
    local = out[len("file:"):] if out.startswith("file:") else out
    for name in ("classified_stargazers", "star_history", "profile_score", "flagged_users"):
        assert table_of_set(spark, out, name).count() > 0, name
    (csv,) = glob.glob(os.path.join(local, "real_vs_raw_report", "*.csv"))
    with open(csv, encoding="utf-8") as f:
        header = f.readline().strip().split(",")
    assert header == ["repo", "date", "raw_count", "real_count", "raw_total", "real_total"]
    history = table_of_set(spark, out, "star_history").orderBy("date").collect()
    assert history[-1].raw_total == n
