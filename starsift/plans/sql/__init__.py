"""Reference SQL (DuckDB dialect) stating what each named query returns.

Each ``<query>.sql`` file holds the final SELECT of one query. Archive-detector
queries run on top of the relations of ``archive_detector_relations.sql``,
which are written in the all-pairs form and so check the pair-free Spark plan
independently. Input tables are views under their own names.
"""

from __future__ import annotations

import os

HERE = os.path.dirname(__file__)

# The flagship target and range of the single-target queries.
ONE_TARGET = (
    "SELECT 'lumenforge/quickgrid' AS target_repo, DATE '2025-10-01' AS start_day, "
    "DATE '2025-12-31' AS end_day"
)
ALL_TARGETS = "SELECT target_repo, start_day, end_day FROM scan_targets"
ONE_REPO = "SELECT 'lumenforge/quickgrid' AS repo"
ALL_REPOS = "SELECT target_repo AS repo FROM scan_targets"


def _read(name: str) -> str:
    with open(os.path.join(HERE, name), encoding="utf-8") as f:
        return f.read()


def _relations(targets: str) -> str:
    return _read("archive_detector_relations.sql").replace("{targets}", targets)


def _profile_relations(repos: str) -> str:
    return _read("profile_detector_relations.sql").replace("{repos}", repos)


def reference_query(name: str) -> str:
    """Full DuckDB SQL text of query ``name``."""
    body = _read(f"{name}.sql")
    first = body.lstrip().splitlines()[0] if body.strip() else ""
    if first.startswith("-- over: archive one"):
        return _relations(ONE_TARGET) + "\n" + body
    if first.startswith("-- over: archive all"):
        return _relations(ALL_TARGETS) + "\n" + body
    if first.startswith("-- over: profiles one"):
        return _profile_relations(ONE_REPO) + "\n" + body
    if first.startswith("-- over: profiles all"):
        return _profile_relations(ALL_REPOS) + "\n" + body
    return body


def reference_queries() -> dict[str, str]:
    """Every query that has a reference SQL file, by name."""
    names = sorted(
        f[:-4]
        for f in os.listdir(HERE)
        if f.endswith(".sql") and not f.endswith("_relations.sql")
    )
    return {n: reference_query(n) for n in names}
