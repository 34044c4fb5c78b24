"""The threshold grid against separate runs of the detector, and the repaired archive."""

from __future__ import annotations

import dataclasses
from collections import Counter

from starsift.config import DEFAULT_ARCHIVE_RULES
from starsift.operators.repair import repair_archive
from starsift.plans import archive_jobs
from starsift.sources.tables import read_table


def test_grid_equals_separate_runs(spark, sf0001):
    rows = archive_jobs.archive_rule_fit(spark, sf0001).collect()
    assert len(rows) == len({tuple(r)[:4] for r in rows}) == 81
    latest = {}
    for r in sorted(read_table(spark, sf0001, "reviewed_accounts").collect(), key=lambda r: r.reviewed_at):
        latest[r.login] = r.verdict == "fake"
    d = archive_jobs.all_targets_detector(spark, sf0001)
    labels = {}
    for r in rows:
        key = (r.min_shared, r.min_repos, r.min_share, r.max_events)
        rules = dataclasses.replace(
            DEFAULT_ARCHIVE_RULES, suspicious_min_shared=float(r.min_shared), cluster_min_repos=r.min_repos,
            cluster_min_share=r.min_share, low_max_actions=r.max_events,
        )
        if r.min_shared not in labels:  # repo statistics don't depend on the other three
            labels[r.min_shared] = d.with_rules(rules).actor_suspicious_overlap().collect()
        n = Counter()
        for a in labels[r.min_shared]:
            if a.actor in latest:
                cluster = a.n_spammy_repo_overlap >= r.min_repos and a.p_spammy_repo_overlap > r.min_share and a.actions_per_repo < 2
                low = a.n_dates == a.n_repos == a.n_orgs == 1 and a.n <= r.max_events
                n[cluster or low, latest[a.actor]] += 1
        assert (r.tp, r.fp, r.fn, r.tn) == (n[True, True], n[True, False], n[False, True], n[False, False]), key
        divisor = 2 * r.tp + r.fp + r.fn
        assert r.f1 == (2 * r.tp / divisor if divisor else None)
    top = max((r.f1 for r in rows if r.f1 is not None), default=None)
    assert all(r.best == (r.f1 is not None and r.f1 == top) for r in rows)


def test_repairing_twice_changes_nothing(spark, sf0001):
    once = repair_archive(read_table(spark, sf0001, "archive_events"))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, repair_archive(once).collect()))
