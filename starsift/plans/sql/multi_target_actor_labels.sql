-- over: archive all
SELECT target_repo, actor, n_repos, n_spammy_repo_overlap, fake_acct FROM actor_labels
