-- over: profiles one
SELECT date, raw_count, real_count, raw_total, real_total FROM star_history
