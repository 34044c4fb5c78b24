"""Parameters of both detectors, as frozen dataclasses.

Every threshold of the rules is a field, so a run can be re-scored under other
cut-offs without editing code (see ``threshold_sensitivity``).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


@dataclass(frozen=True)
class ScanTarget:
    """A repository to score and the inclusive range of archive day shards to use."""

    repo: str
    start_day: dt.date
    end_day: dt.date


@dataclass(frozen=True)
class ArchiveRules:
    """Cut-offs of the archive detector.

    ``heavy_repos``: actors on more than this many distinct repos are left out
    of repo statistics (they are still labelled).
    ``suspicious_*``: a repo is suspicious when the mean number of light actors
    it shares with its partners is at least ``suspicious_min_shared``, or at
    least ``suspicious_alt_shared`` with a mean share of at least
    ``suspicious_min_share``.
    ``cluster_*``: an actor is an activity cluster when it touched at least
    ``cluster_min_repos`` suspicious repos, those are more than
    ``cluster_min_share`` of its repos, and it made fewer than
    ``cluster_max_actions_per_repo`` actions per repo.
    ``low_*``: an actor is low activity when it was active on exactly
    ``low_dates`` dates, ``low_repos`` repos and ``low_orgs`` orgs with at most
    ``low_max_actions`` actions.
    """

    star_type: str = "WatchEvent"
    bot_suffix: str = "[bot]"
    no_org: str = "no org"
    heavy_repos: int = 200
    min_repo_actors: int = 2
    min_pair_actors: int = 2
    suspicious_min_shared: float = 4.0
    suspicious_alt_shared: float = 3.0
    suspicious_min_share: float = 0.5
    cluster_min_repos: int = 2
    cluster_min_share: float = 0.5
    cluster_max_actions_per_repo: float = 2.0
    low_dates: int = 1
    low_repos: int = 1
    low_orgs: int = 1
    low_max_actions: int = 2


@dataclass(frozen=True)
class ProfileRules:
    """Cut-offs of the ten-condition throwaway-account rule.

    A profile matches when followers and following are below their limits,
    it has exactly ``gists`` gists and fewer than ``max_public_repos`` repos,
    it was created after ``created_after`` (UTC calendar day), email, bio and
    hireable are unset, blog is unset or empty, and the star, the last profile
    update and the account creation fall on the same UTC day.
    """

    max_followers: int = 2
    max_following: int = 2
    gists: int = 0
    max_public_repos: int = 5
    created_after: dt.date = dt.date(2022, 1, 1)


DEFAULT_ARCHIVE_RULES = ArchiveRules()
DEFAULT_PROFILE_RULES = ProfileRules()

# Labels written by the archive detector.
CLUSTER = "suspected-activity_cluster"
LOW_ACTIVITY = "suspected-low_activity"
UNKNOWN = "unknown"
