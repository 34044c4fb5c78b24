"""starsift: find inauthentic stars on code repositories with Spark.

Two detectors are offered, both as plain DataFrame functions:

* the archive detector reads a public activity-event archive, takes every
  account that starred a target repository, measures how its activity
  overlaps with the other stargazers, finds repositories they touch in
  concert and labels each account (activity cluster, low activity, unknown);
* the profile detector joins a repository's stargazer list to profile
  snapshots, flags throwaway accounts with a ten-condition rule and builds
  real-versus-raw star histories.

Operators live in :mod:`starsift.operators`, readers and writers in
:mod:`starsift.sources`, column expressions in :mod:`starsift.functions`,
end-to-end pipelines and named jobs in :mod:`starsift.plans` and the
continuous variants in :mod:`starsift.streaming`.
"""

from starsift.config import ArchiveRules, ProfileRules, ScanTarget

__all__ = ["ArchiveRules", "ProfileRules", "ScanTarget"]
