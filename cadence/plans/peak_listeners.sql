-- Users listening at each moment a play starts or an hour begins; the first moment with the most, for each hour with a start.
WITH p AS (
  SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS u, ts AS s, ts + CAST(floor(length) AS BIGINT) * 1000 AS e
  FROM log_feed WHERE page = 'NextSong' AND length >= 1 AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), hours AS (SELECT DISTINCT s // 3600000 AS h FROM p),
moments AS (SELECT DISTINCT s AS t FROM p UNION SELECT h * 3600000 FROM hours),
n AS (
  SELECT m.t, count(DISTINCT p.u) AS listeners FROM moments m JOIN p ON p.s <= m.t AND p.e > m.t GROUP BY m.t
)
SELECT make_timestamp(h * 3600000000) AS hour_start, max(listeners) AS peak_listeners,
       make_timestamp(arg_min(t, (-listeners, t)) * 1000) AS peak_at
FROM hours JOIN n ON n.t // 3600000 = h GROUP BY h
