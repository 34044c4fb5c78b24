-- over: archive one
SELECT actor, n_spammy_repo_overlap, p_spammy_repo_overlap, actions_per_repo
FROM actor_labels
WHERE n_spammy_repo_overlap >= 2 AND p_spammy_repo_overlap > 0.5 AND actions_per_repo < 2
