-- over: profiles all
SELECT repo AS target_repo, date, raw_count, real_count, raw_total, real_total FROM star_history
