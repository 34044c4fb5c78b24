"""Merged tables keep their rows when a write stops halfway."""

from __future__ import annotations

import datetime as dt

import pytest

from starsift.config import ScanTarget
from starsift.plans.archive_detector import ArchiveDetector, detect_from_archive
from starsift.sources.sinks import table_of_set
from starsift.sources.tables import targets_frame
from tests.fixtures import archive_df, main_fixture_rows


def test_a_run_stopped_between_tables_leaves_the_last_set(spark, tmp_path, monkeypatch):
    rows, out = main_fixture_rows(), str(tmp_path / "run")
    targets = targets_frame(spark, [ScanTarget("t/t", dt.date(2023, 1, 1), dt.date(2023, 12, 31))])
    names = ["actions", "actor_summary", "repo_summary", "star_stats"]

    def stored():
        return {n: sorted(map(repr, table_of_set(spark, out, n).collect())) for n in names}

    detect_from_archive(ArchiveDetector(archive_df(spark, rows), targets), out)
    first = stored()
    assert all(first.values())

    def stop(self):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(ArchiveDetector, "repo_summary", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            detect_from_archive(ArchiveDetector(archive_df(spark, rows[:10]), targets), out)
    assert stored() == first
    detect_from_archive(ArchiveDetector(archive_df(spark, rows[:10]), targets), out)
    assert stored()["actions"] != first["actions"]
