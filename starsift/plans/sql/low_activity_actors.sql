-- over: archive one
SELECT actor, n FROM actor_activity WHERE n_dates = 1 AND n_repos = 1 AND n_orgs = 1 AND n <= 2
