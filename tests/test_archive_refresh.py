"""Raw event files taken in by batch and by stream, and scores brought up to date."""

from __future__ import annotations

import datetime as dt
import gzip
import os
from collections import Counter

from starsift.config import ScanTarget
from starsift.plans.archive_refresh import refresh_run, score_targets, touched_targets
from starsift.sources.event_files import stored_lines, _placed
from starsift.sources.sinks import current_table
from starsift.sources.tables import read_table, targets_frame
from starsift.streaming.intake import added_events


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def land(lines, folder):
    """Gzip files of (source_file, line_no, line) rows; returns the folder."""
    os.makedirs(folder, exist_ok=True)
    files = {}
    for r in sorted(lines.collect(), key=lambda r: (r.source_file, r.line_no)):
        files.setdefault(r.source_file, []).append(r.line.replace("\n", " "))
    for name, text in files.items():
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in text))
    return str(folder)


def test_lines_are_numbered_in_gzip_and_in_blocks(spark, tmp_path):
    texts = [("" if i % 7 == 0 else f"line {i} é " + "x" * (i % 50)) for i in range(4000)]
    with gzip.open(tmp_path / "a.json.gz", "wt", encoding="utf-8") as f:
        f.write("\n".join(texts))
    (tmp_path / "b.json").write_text("\n".join(texts), encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        text = spark.read.schema("value string").text(str(tmp_path))
        assert _placed(text).select("source_file", "block").distinct().count() > 10
        got = {(r.source_file, r.line_no): r.line for r in stored_lines(_placed(text)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == {(f, i): t for f in ("a.json.gz", "b.json") for i, t in enumerate(texts, 1)}


def test_scores_after_intake_equal_a_full_run(spark, sf0001, tmp_path):
    archive, targets = read_table(spark, sf0001, "archive_events"), read_table(spark, sf0001, "scan_targets")
    files = land(read_table(spark, sf0001, "archive_lines"), tmp_path / "files")
    first = refresh_run(spark, files, archive, targets, str(tmp_path / "out"))
    got = rows(first)
    added = added_events(spark, str(tmp_path / "out"))
    full = score_targets(archive.unionByName(added), targets)
    assert rows(first.select(full.columns)) == rows(full)
    assert rows(first.select("target_repo", "total_before", "fake_before", "p_fake_before")) == rows(
        score_targets(archive, targets).select("target_repo", "total_users_starring_repo", "fake_stars", "p_fake")
    )
    assert all(r.total_users_starring_repo >= r.total_before for r in first.collect())
    touched = {r[0] for r in touched_targets(archive, added, targets).collect()}
    ended = {r.target_repo for r in targets.collect() if r.end_day < dt.date(2025, 12, 25)}
    assert touched and ended and not touched & ended
    # the same files again
    assert rows(refresh_run(spark, files, archive, targets, str(tmp_path / "out"))) == got
    assert rows(current_table(spark, str(tmp_path / "out" / "star_stats"))) == rows(full)


def test_new_activity_of_an_old_stargazer_touches_its_target(spark):
    day = dt.date(2025, 12, 26)

    def event(i, kind, actor, repo):
        return (i, kind, actor, None, repo, None, None, dt.datetime(2025, 12, 26), day)

    schema = "event_id long, type string, actor_login string, actor_avatar_url string, repo_name string, org_login string, payload string, created_at timestamp, day date"
    archive = spark.createDataFrame([event(1, "WatchEvent", "a", "o/t"), event(2, "WatchEvent", "b", "o/u")], schema)
    added = spark.createDataFrame([event(3, "PushEvent", "a", "o/x"), event(4, "WatchEvent", "c[bot]", "o/u"), event(5, "PushEvent", "z", "o/u")], schema)
    targets = targets_frame(spark, [ScanTarget(r, day, day) for r in ("o/t", "o/u")])
    assert [r[0] for r in touched_targets(archive, added, targets).collect()] == ["o/t"]
