"""The archive detector as one composed plan.

:class:`ArchiveDetector` wires the operators for a table of scan targets and
exposes every intermediate relation by name, each a lazy DataFrame. Nothing
runs until a relation is read or :func:`detect_from_archive` writes the result
tables. Every relation carries ``target_repo``: one detector scores any number
of targets from the same scan, each over its own shard range, and no cohort,
heavy list, partner or suspicious repo is shared between targets.

Plan shape (shuffles at each grouping and non-broadcast join)::

    archive ─┬─ stars on target ─ bots out ─ cohort
             └─ semi join on actor ─ actions ─┬─ actor counts ─ heavy ─┐
                                              └─ edges ─┬─ light repo edges ─ pair counts ─ partner stats ─ suspicious
                                                        └─ value freq ─ actor overlap
    compared actors + suspicious ─ labels ─ score
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.schemas import ARCHIVE_COLUMNS
from starsift.session import materialize

from starsift.config import DEFAULT_ARCHIVE_RULES, ArchiveRules
from starsift.operators import actors as A
from starsift.operators import cohort as C
from starsift.operators import labels as L
from starsift.operators import repos as R


@dataclass
class ArchiveDetector:
    """All relations of the archive detector for ``targets`` over ``archive``.

    ``archive`` should be pruned to the union of the targets' shard ranges.
    Set ``actions_table`` to a stored actions table to start from it instead of the
    archive (the pipeline does so after writing it).
    """

    archive: DataFrame
    targets: DataFrame
    rules: ArchiveRules = DEFAULT_ARCHIVE_RULES
    actions_table: DataFrame | None = None
    materialize: bool = False
    cohort_table: DataFrame | None = None
    star_repos: tuple[str, ...] | None = None
    _memo: dict = field(default_factory=dict, repr=False)

    def _get(self, name, build, reused: bool = False):
        """Build a relation once. With ``materialize``, relations that several
        branches read (``reused``) are checkpointed when first built, so their
        plan runs once and later stages start from the stored rows."""
        if name not in self._memo:
            df = build()
            if reused and self.materialize:
                df = materialize(df)
            self._memo[name] = df
        return self._memo[name]

    # cohort and actions
    def target_star_events(self) -> DataFrame:
        """Star events on each target; with ``star_repos`` (the targets' names)
        the name filter is also a literal one that reaches the scan."""
        archive = self.archive
        if self.star_repos is not None:
            archive = archive.where(F.col("repo_name").isin(list(self.star_repos)))
        return self._get("stars", lambda: C.target_star_events(archive, self.targets, self.rules))

    def cohort(self) -> DataFrame:
        if self.cohort_table is not None:
            return self.cohort_table
        return self._get(
            "cohort",
            lambda: C.exclude_bots(self.target_star_events(), "actor_login", self.rules).select(
                "target_repo", F.col("actor_login").alias("actor")
            ).distinct(),
        )

    def cohort_event_rows(self) -> DataFrame:
        return self._get(
            "rows",
            lambda: C.cohort_event_rows(self.archive.select(*ARCHIVE_COLUMNS), self.targets, self.rules, self.cohort()),
        )

    def actions(self) -> DataFrame:
        if self.actions_table is not None:
            return self.actions_table
        return self._get("actions", lambda: C.normalize_actions(self.cohort_event_rows(), self.rules))

    # actor side
    def edges(self) -> DataFrame:
        return self._get("edges", lambda: A.actor_edges(self.actions(), self.rules))

    def repo_edges(self) -> DataFrame:
        return self._get("repo_edges", lambda: A.actor_repo_edges(self.actions()))

    def actor_counts(self) -> DataFrame:
        return self._get("counts", lambda: A.actor_counts(self.actions(), self.rules), reused=True)

    def actor_activity(self) -> DataFrame:
        return self._get("activity", lambda: A.actor_activity(self.actions(), self.rules))

    def heavy_actors(self) -> DataFrame:
        return self._get("heavy", lambda: A.heavy_actors(self.actor_counts(), self.rules))

    def compared_actors(self) -> DataFrame:
        return self._get("compared", lambda: A.compared_actors(self.actor_counts()))

    def actor_overlap(self) -> DataFrame:
        """Mean overlap with all other cohort members, with every actor_activity column."""

        def build():
            m = A.actor_overlap_measures(self.edges(), self.actor_counts())
            act = self.actor_activity().drop("n", "n_repos", "actions_per_repo")
            return act.join(m, A.KEY)

        return self._get("actor_overlap", build)

    # repo side
    def light_actions(self) -> DataFrame:
        return self._get("light_actions", lambda: R.light_actions(self.actions(), self.heavy_actors()))

    def light_repo_edges(self) -> DataFrame:
        return self._get(
            "light_edges", lambda: R.light_repo_edges(self.repo_edges(), self.heavy_actors()), reused=True
        )

    def repo_actor_counts(self) -> DataFrame:
        return self._get("n_actors", lambda: R.repo_actor_counts(self.light_repo_edges()))

    def shared_repo_edges(self) -> DataFrame:
        return self._get(
            "shared_edges",
            lambda: R.shared_repo_edges(self.light_repo_edges(), self.repo_actor_counts(), self.rules),
        )

    def pair_counts(self) -> DataFrame:
        return self._get(
            "pair_counts", lambda: R.repo_pair_counts(self.shared_repo_edges(), self.rules), reused=True
        )

    def partner_stats(self) -> DataFrame:
        return self._get(
            "partner_stats", lambda: R.repo_partner_stats(self.pair_counts(), self.repo_actor_counts())
        )

    def suspicious_repos(self) -> DataFrame:
        return self._get(
            "suspicious", lambda: R.suspicious_repos(self.partner_stats(), self.rules), reused=True
        )

    def repo_activity(self) -> DataFrame:
        return self._get("repo_activity", lambda: R.repo_activity(self.light_actions(), self.rules))

    def pair_measures(self) -> DataFrame:
        return self._get(
            "pair_measures",
            lambda: R.pair_measures(
                self.light_actions(), self.pair_counts(), self.repo_actor_counts(), self.rules
            ),
        )

    def repo_pairs(self) -> DataFrame:
        """Surviving ordered repo pairs with their overlaps and shared actors."""
        return self._get(
            "repo_pairs",
            lambda: R.repo_pairs(
                self.pair_measures(), R.pair_shared_actors(self.shared_repo_edges(), self.pair_counts())
            ),
        )

    def repo_profiles(self) -> DataFrame:
        return self._get(
            "repo_profiles", lambda: R.repo_profiles(self.light_actions(), self.repo_actor_counts(), self.rules), reused=True
        )

    def repo_overlap(self) -> DataFrame:
        """Every repo with a partner: activity, overlaps and shared values, without lists of actors."""

        def build():
            profiles = self.repo_profiles()
            values = self._get("partner_values", lambda: R.partner_values(profiles, self.pair_counts()), reused=True)
            return R.repo_overlap(profiles, values)

        return self._get("repo_overlap", build, reused=True)

    def repo_summary(self) -> DataFrame:
        """``repo_overlap`` with each repo's label."""
        return self._get("repo_summary", lambda: L.classify_repos(self.repo_overlap(), self.suspicious_repos()))

    def with_actors(self, repos: DataFrame) -> DataFrame:
        """``repo_overlap`` or ``repo_summary`` rows with their lists of actors."""
        return R.with_actor_lists(repos, self.shared_repo_edges())

    # labels and score
    def actor_suspicious_overlap(self) -> DataFrame:
        return self._get(
            "spammy",
            lambda: L.actor_suspicious_overlap(
                self.compared_actors(), self.repo_edges(), self.suspicious_repos()
            ),
        )

    def actor_labels(self) -> DataFrame:
        """Every compared actor with its counts, suspicious-repo overlap and label."""
        return self._get("labels", lambda: L.classify_actors(self.actor_suspicious_overlap(), self.rules))

    def actor_summary(self) -> DataFrame:
        """actor_overlap plus the suspicious-repo overlap and the label."""

        def build():
            lab = self.actor_labels().select(
                *A.KEY,
                "spammy_repo_overlap",
                "n_spammy_repo_overlap",
                "p_spammy_repo_overlap",
                "fake_acct",
            )
            return self.actor_overlap().join(lab, A.KEY)

        return self._get("actor_summary", build)

    def star_stats(self) -> DataFrame:
        return self._get("star_stats", lambda: L.star_stats(self.actor_labels(), self.targets))

    def with_rules(self, rules: ArchiveRules) -> "ArchiveDetector":
        """The same inputs scored under other cut-offs (actions and edges are reused)."""
        return ArchiveDetector(
            self.archive, self.targets, rules, self.actions_table, self.materialize, self.cohort_table,
            self.star_repos,
        )

    def checkpointed(self) -> "ArchiveDetector":
        """The same detector starting from an actions table computed once.

        The table is written to the session's reliable checkpoint directory
        (``spark.checkpoint.dir``), so every branch reads it instead of
        re-scanning the archive, and a lost executor recomputes only from it.
        """

        if self.actions_table is not None and self.materialize:
            return self
        # Nothing after the actions table reads the raw payload, so it is left
        # out before the archive meets the cohort.
        actions = self.actions_table
        if actions is None:
            rows = C.cohort_event_rows(C.without_payload(self.archive), self.targets, self.rules, self.cohort())
            actions = materialize(C.normalize_actions(rows, self.rules))
        return ArchiveDetector(
            self.archive, self.targets, self.rules, actions, materialize=True,
            cohort_table=self.cohort_table, star_repos=self.star_repos,
        )


@dataclass
class ArchiveResult:
    """The stored tables and queryable relations of one archive-detector run."""

    out_dir: str
    actions: DataFrame
    actor_summary: DataFrame
    repo_summary: DataFrame
    star_stats: DataFrame
    views: list[str]


def detect_from_archive(
    detector: ArchiveDetector, out_dir: str, view_prefix: str = ""
) -> ArchiveResult:
    """Run the archive detector end to end and store its tables under ``out_dir``.

    Writes the actions table in full, then ``actor_summary``, ``repo_summary`` and
    ``star_stats`` from it. The four replace those of the last run together, once
    all are written (read them with ``table_of_set``). Also registers ``actor_overlap``, ``repo_overlap`` and ``suspicious_repos`` as
    temporary views. Every later stage starts from the stored actions.
    """
    from starsift.sources.sinks import TableSet, register_views

    tables = TableSet(detector.archive.sparkSession, out_dir)
    actions = tables.write("actions", detector.actions())
    stored = ArchiveDetector(detector.archive, detector.targets, detector.rules, actions).checkpointed()
    actor_summary = tables.write("actor_summary", stored.actor_summary())
    repo_summary = tables.write("repo_summary", stored.with_actors(stored.repo_summary()))
    # The score counts the labels just stored, so no label is computed twice.
    stats = tables.write("star_stats", L.star_stats(actor_summary, stored.targets))
    tables.complete()
    views = register_views(
        {
            "actor_overlap": stored.actor_overlap(),
            "repo_overlap": stored.with_actors(stored.repo_overlap()),
            "suspicious_repos": stored.suspicious_repos(),
        },
        view_prefix,
    )
    return ArchiveResult(out_dir, actions, actor_summary, repo_summary, stats, views)
