-- over: archive one
SELECT date, all_count, cluster_count, low_count, unknown_count,
  CAST(sum(all_count) OVER (ORDER BY date) AS BIGINT) AS all_total,
  CAST(sum(unknown_count) OVER (ORDER BY date) AS BIGINT) AS real_total
FROM (
  SELECT CAST(timezone('UTC', star_time) AS DATE) AS date,
    CAST(count(*) AS BIGINT) AS all_count,
    CAST(count(*) FILTER (WHERE fake_acct = 'suspected-activity_cluster') AS BIGINT) AS cluster_count,
    CAST(count(*) FILTER (WHERE fake_acct = 'suspected-low_activity') AS BIGINT) AS low_count,
    CAST(count(*) FILTER (WHERE fake_acct = 'unknown') AS BIGINT) AS unknown_count
  FROM actor_labels WHERE star_time IS NOT NULL GROUP BY 1
) d
