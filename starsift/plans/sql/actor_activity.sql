-- over: archive one
SELECT actor, events, min_activity, max_activity, star_time, dates, n, actor_avatars, repos, orgs,
  n_events, n_dates, n_repos, n_orgs, actions_per_repo
FROM actor_activity
