-- over: archive one
SELECT repo, events, min_activity, max_activity, star_time, dates, n, actors, orgs,
  n_events, n_dates, n_actors, n_orgs,
  n_events_overlap, n_dates_overlap, n_actor_overlap, n_org_overlap,
  p_events_overlap, p_dates_overlap, p_actor_overlap, p_org_overlap,
  events_overlap, dates_overlap, actor_overlap, org_overlap, actions_per_actor
FROM repo_overlap
