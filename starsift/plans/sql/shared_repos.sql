-- over: archive one
SELECT repo, n_actors FROM repo_activity WHERE n_actors >= 2
