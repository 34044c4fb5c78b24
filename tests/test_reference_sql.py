"""Every query with reference SQL returns exactly the rows that SQL states (sf0.01).

The archive-detector SQL is written in the all-pairs form, so these tests also
check the pair-free rewrites of the Spark plan.
"""

from __future__ import annotations

import pytest

from starsift.plans import archive_jobs, ingest_jobs, profile_jobs
from starsift.plans.sql import reference_queries
from tests.compare import diff, duck, duck_rows, spark_rows

REFERENCE = reference_queries()


def job(name):
    return getattr(archive_jobs, name, None) or getattr(profile_jobs, name, None) or getattr(ingest_jobs, name)


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_query_matches_reference_sql(spark, sf001, con, name):
    got = spark_rows(job(name)(spark, sf001))
    want = duck_rows(con, REFERENCE[name])
    assert got == want, diff(got, want)


ODD_TABLES = [
    "event_labels",
    "cohort_actions",
    "actor_labels",
    "archive_star_stats",
    "repo_overlap",
    "multi_target_repo_summary",
    "multi_target_scoring",
    "profile_records",
    "classified_stargazers",
    "star_history",
    "stargazer_list_load",
    "archive_quality_report",
]
