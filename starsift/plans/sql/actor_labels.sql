-- over: archive one
SELECT actor, n, n_dates, n_repos, n_orgs, actions_per_repo, n_spammy_repo_overlap, p_spammy_repo_overlap, fake_acct
FROM actor_labels
