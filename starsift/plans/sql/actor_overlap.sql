-- over: archive one
SELECT actor, n, n_repos, actions_per_repo,
  n_events_overlap, n_dates_overlap, n_repo_overlap, n_org_overlap,
  p_events_overlap, p_dates_overlap, p_repo_overlap, p_org_overlap,
  events_overlap, dates_overlap, repo_overlap, org_overlap
FROM actor_overlap
