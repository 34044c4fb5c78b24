-- Every relation of the archive detector, written in the all-pairs form
-- (cross joins over actors and over repos) as an independent check of the
-- pair-free Spark plan. DuckDB dialect. {targets} is a query giving
-- (target_repo, start_day, end_day).
WITH tg AS ({targets}),
target_stars AS (
  SELECT tg.target_repo, a.*
  FROM archive_events a JOIN tg
    ON a.repo_name = tg.target_repo AND a.day BETWEEN tg.start_day AND tg.end_day
  WHERE a.type = 'WatchEvent'
),
cohort AS (
  SELECT DISTINCT target_repo, actor_login AS actor
  FROM target_stars
  WHERE actor_login IS NOT NULL AND NOT ends_with(actor_login, '[bot]')
),
event_rows AS (
  SELECT c.target_repo, a.*
  FROM archive_events a
  JOIN cohort c ON a.actor_login = c.actor
  JOIN tg ON tg.target_repo = c.target_repo
  WHERE a.day BETWEEN tg.start_day AND tg.end_day
),
actions AS (
  SELECT target_repo,
    actor_login AS actor,
    type || coalesce(
      CASE WHEN json_valid(payload) AND json_type(payload::JSON) = 'OBJECT'
           THEN nullif(CAST(json_extract(payload, '$.action') AS VARCHAR), 'null') END, '') AS event,
    CAST(timezone('UTC', created_at) AS DATE) AS date,
    created_at,
    actor_avatar_url AS avatar_url,
    repo_name AS repo,
    org_login AS org,
    payload,
    coalesce(repo_name = target_repo, false) AS is_target_repo,
    coalesce(type = 'WatchEvent', false) AS is_star
  FROM event_rows
),
actor_sets AS (
  SELECT target_repo, actor,
    list_sort(list(DISTINCT event)) AS events,
    min(created_at) AS min_activity,
    max(created_at) AS max_activity,
    min(CASE WHEN is_target_repo AND is_star THEN created_at END) AS star_time,
    list_sort(list(DISTINCT date)) AS dates,
    count(*) AS n,
    coalesce(list_sort(list(DISTINCT avatar_url) FILTER (WHERE avatar_url IS NOT NULL)), []) AS actor_avatars,
    coalesce(list_sort(list(DISTINCT repo) FILTER (WHERE repo IS NOT NULL)), []) AS repos,
    list_sort(list(DISTINCT coalesce(org, 'no org'))) AS orgs
  FROM actions GROUP BY target_repo, actor
),
actor_activity AS (
  SELECT *,
    CAST(len(events) AS BIGINT) AS n_events, CAST(len(dates) AS BIGINT) AS n_dates,
    CAST(len(repos) AS BIGINT) AS n_repos, CAST(len(orgs) AS BIGINT) AS n_orgs,
    n / len(repos) AS actions_per_repo
  FROM actor_sets
),
actor_pairs AS (
  SELECT a.target_repo, a.actor, b.actor AS actor2,
    list_sort(list_intersect(a.events, b.events)) AS events_overlap,
    list_sort(list_intersect(a.dates, b.dates)) AS dates_overlap,
    list_sort(list_intersect(a.repos, b.repos)) AS repo_overlap,
    list_sort(list_intersect(a.orgs, b.orgs)) AS org_overlap,
    a.n_events, a.n_dates, a.n_repos, a.n_orgs
  FROM actor_activity a JOIN actor_activity b
    ON a.target_repo = b.target_repo AND a.actor <> b.actor
),
actor_means AS (
  SELECT target_repo, actor, count(*) AS others,
    CAST(sum(len(events_overlap)) AS BIGINT) AS s_events,
    CAST(sum(len(dates_overlap)) AS BIGINT) AS s_dates,
    CAST(sum(len(repo_overlap)) AS BIGINT) AS s_repos,
    CAST(sum(len(org_overlap)) AS BIGINT) AS s_orgs,
    list_sort(list_distinct(flatten(list(events_overlap)))) AS events_overlap,
    list_sort(list_distinct(flatten(list(dates_overlap)))) AS dates_overlap,
    list_sort(list_distinct(flatten(list(repo_overlap)))) AS repo_overlap,
    list_sort(list_distinct(flatten(list(org_overlap)))) AS org_overlap
  FROM actor_pairs GROUP BY target_repo, actor
),
actor_overlap AS (
  SELECT a.*,
    m.s_events / m.others AS n_events_overlap,
    m.s_dates / m.others AS n_dates_overlap,
    m.s_repos / m.others AS n_repo_overlap,
    m.s_orgs / m.others AS n_org_overlap,
    m.s_events / (m.others * a.n_events) AS p_events_overlap,
    m.s_dates / (m.others * a.n_dates) AS p_dates_overlap,
    m.s_repos / (m.others * a.n_repos) AS p_repo_overlap,
    m.s_orgs / (m.others * a.n_orgs) AS p_org_overlap,
    m.events_overlap, m.dates_overlap, m.repo_overlap, m.org_overlap
  FROM actor_activity a JOIN actor_means m USING (target_repo, actor)
),
heavy_actors AS (
  SELECT target_repo, actor, n_repos FROM actor_activity WHERE n_repos > 200
),
light_actions AS (
  SELECT a.* FROM actions a
  WHERE NOT EXISTS (SELECT 1 FROM heavy_actors h WHERE h.target_repo = a.target_repo AND h.actor = a.actor)
),
repo_sets AS (
  SELECT target_repo, repo,
    list_sort(list(DISTINCT event)) AS events,
    min(created_at) AS min_activity,
    max(created_at) AS max_activity,
    min(CASE WHEN is_target_repo AND is_star THEN created_at END) AS star_time,
    list_sort(list(DISTINCT date)) AS dates,
    count(*) AS n,
    list_sort(list(DISTINCT actor)) AS actors,
    list_sort(list(DISTINCT coalesce(org, 'no org'))) AS orgs
  FROM light_actions WHERE repo IS NOT NULL GROUP BY target_repo, repo
),
repo_activity AS (
  SELECT *,
    CAST(len(events) AS BIGINT) AS n_events, CAST(len(dates) AS BIGINT) AS n_dates,
    CAST(len(actors) AS BIGINT) AS n_actors, CAST(len(orgs) AS BIGINT) AS n_orgs,
    n / len(actors) AS actions_per_actor
  FROM repo_sets
),
repo_pairs AS (
  SELECT a.target_repo, a.repo, b.repo AS repo2,
    list_sort(list_intersect(a.events, b.events)) AS events_overlap,
    list_sort(list_intersect(a.dates, b.dates)) AS dates_overlap,
    list_sort(list_intersect(a.actors, b.actors)) AS actor_overlap,
    list_sort(list_intersect(a.orgs, b.orgs)) AS org_overlap,
    a.n_events, a.n_dates, a.n_actors, a.n_orgs
  FROM repo_activity a JOIN repo_activity b
    ON a.target_repo = b.target_repo AND a.repo <> b.repo
  WHERE a.n_actors >= 2 AND b.n_actors >= 2
    AND len(list_intersect(a.actors, b.actors)) >= 2
),
repo_means AS (
  SELECT target_repo, repo, count(*) AS partners,
    CAST(sum(len(events_overlap)) AS BIGINT) AS s_events,
    CAST(sum(len(dates_overlap)) AS BIGINT) AS s_dates,
    CAST(sum(len(actor_overlap)) AS BIGINT) AS s_actors,
    CAST(sum(len(org_overlap)) AS BIGINT) AS s_orgs,
    list_sort(list_distinct(flatten(list(events_overlap)))) AS events_overlap,
    list_sort(list_distinct(flatten(list(dates_overlap)))) AS dates_overlap,
    list_sort(list_distinct(flatten(list(actor_overlap)))) AS actor_overlap,
    list_sort(list_distinct(flatten(list(org_overlap)))) AS org_overlap
  FROM repo_pairs GROUP BY target_repo, repo
),
repo_overlap AS (
  SELECT a.*,
    m.s_events / m.partners AS n_events_overlap,
    m.s_dates / m.partners AS n_dates_overlap,
    m.s_actors / m.partners AS n_actor_overlap,
    m.s_orgs / m.partners AS n_org_overlap,
    m.s_events / (m.partners * a.n_events) AS p_events_overlap,
    m.s_dates / (m.partners * a.n_dates) AS p_dates_overlap,
    m.s_actors / (m.partners * a.n_actors) AS p_actor_overlap,
    m.s_orgs / (m.partners * a.n_orgs) AS p_org_overlap,
    m.events_overlap, m.dates_overlap, m.actor_overlap, m.org_overlap
  FROM repo_activity a JOIN repo_means m USING (target_repo, repo)
),
suspicious_repos AS (
  SELECT target_repo, repo FROM repo_overlap
  WHERE n_actor_overlap >= 4 OR (n_actor_overlap >= 3 AND p_actor_overlap >= 0.5)
),
repo_labels AS (
  SELECT r.*, CASE WHEN s.repo IS NOT NULL THEN 'suspected-activity_cluster' ELSE 'unknown' END AS fake_acct
  FROM repo_overlap r LEFT JOIN suspicious_repos s USING (target_repo, repo)
),
suspicious_lists AS (
  SELECT target_repo, list(repo) AS repos FROM suspicious_repos GROUP BY target_repo
),
actor_suspicious_overlap AS (
  SELECT o.target_repo, o.actor,
    coalesce(list_sort(list_intersect(o.repos, s.repos)), []) AS spammy_repo_overlap
  FROM actor_overlap o LEFT JOIN suspicious_lists s USING (target_repo)
),
actor_labels AS (
  SELECT o.*, x.spammy_repo_overlap,
    CAST(len(x.spammy_repo_overlap) AS BIGINT) AS n_spammy_repo_overlap,
    len(x.spammy_repo_overlap) / o.n_repos AS p_spammy_repo_overlap,
    CASE
      WHEN len(x.spammy_repo_overlap) >= 2 AND len(x.spammy_repo_overlap) / o.n_repos > 0.5
           AND o.actions_per_repo < 2 THEN 'suspected-activity_cluster'
      WHEN o.n_dates = 1 AND o.n_repos = 1 AND o.n_orgs = 1 AND o.n <= 2 THEN 'suspected-low_activity'
      ELSE 'unknown'
    END AS fake_acct
  FROM actor_overlap o JOIN actor_suspicious_overlap x USING (target_repo, actor)
),
star_stats AS (
  SELECT tg.target_repo,
    CAST(count(l.actor) AS BIGINT) AS total_users_starring_repo,
    CAST(count(l.actor) FILTER (WHERE l.fake_acct LIKE '%suspected%') AS BIGINT) AS fake_stars,
    CAST(count(l.actor) FILTER (WHERE l.fake_acct LIKE '%cluster%') AS BIGINT) AS fake_stars_activity_cluster,
    CAST(count(l.actor) FILTER (WHERE l.fake_acct LIKE '%low%') AS BIGINT) AS fake_stars_low_activity,
    CAST(count(l.actor) FILTER (WHERE l.fake_acct = 'unknown') AS BIGINT) AS real_stars,
    CASE WHEN count(l.actor) > 0
      THEN count(l.actor) FILTER (WHERE l.fake_acct LIKE '%suspected%') / count(l.actor) * 100 END AS p_fake
  FROM tg LEFT JOIN actor_labels l ON l.target_repo = tg.target_repo
  GROUP BY tg.target_repo
)
