-- Listeners of each first week who play in each week from then on.
WITH w AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS u, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS week
  FROM log_feed WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), f AS (SELECT u, min(week) AS cohort_week FROM w GROUP BY u),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM f GROUP BY cohort_week)
SELECT cohort_week, CAST((week - cohort_week) / 7 AS INTEGER) AS weeks_later, cohort_users,
       count(*) AS listeners, count(*) / cohort_users AS retention
FROM w JOIN f USING (u) JOIN n USING (cohort_week) GROUP BY cohort_week, week, cohort_users
