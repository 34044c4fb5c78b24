-- over: archive one
SELECT total_users_starring_repo, fake_stars, fake_stars_activity_cluster, fake_stars_low_activity, real_stars, p_fake
FROM star_stats
