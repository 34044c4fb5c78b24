-- over: archive one
SELECT repo, events, min_activity, max_activity, star_time, dates, n, actors, orgs,
  n_events, n_dates, n_actors, n_orgs, actions_per_actor
FROM repo_activity
