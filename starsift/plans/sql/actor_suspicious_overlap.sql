-- over: archive one
SELECT actor, spammy_repo_overlap, n_spammy_repo_overlap, p_spammy_repo_overlap FROM actor_labels
