-- over: archive one
SELECT actor, n_repos FROM heavy_actors
