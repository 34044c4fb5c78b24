-- over: archive one
SELECT repo, repo2,
  CAST(len(events_overlap) AS BIGINT) AS n_events_overlap, CAST(len(dates_overlap) AS BIGINT) AS n_dates_overlap,
  CAST(len(actor_overlap) AS BIGINT) AS n_actor_overlap, CAST(len(org_overlap) AS BIGINT) AS n_org_overlap,
  len(events_overlap) / n_events AS p_events_overlap, len(dates_overlap) / n_dates AS p_dates_overlap,
  len(actor_overlap) / n_actors AS p_actor_overlap, len(org_overlap) / n_orgs AS p_org_overlap,
  actor_overlap
FROM repo_pairs
