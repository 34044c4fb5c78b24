-- over: archive all
SELECT r.target_repo, r.repo, r.n_actors, r.n_actor_overlap, r.p_actor_overlap
FROM repo_overlap r JOIN suspicious_repos s USING (target_repo, repo)
