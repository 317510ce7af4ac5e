-- Each play of the stamped log with the user's state in force; states are runs of equal names, gender and level.
WITH e AS (
  SELECT TRY_CAST(userId AS INTEGER) AS u, firstName AS f, lastName AS l, gender AS g, level AS v, ts, src_file, src_line
  FROM log_feed WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL
), m AS (
  SELECT *, row_number() OVER w = 1 OR lag(f) OVER w IS DISTINCT FROM f OR lag(l) OVER w IS DISTINCT FROM l
         OR lag(g) OVER w IS DISTINCT FROM g OR lag(v) OVER w IS DISTINCT FROM v AS starts
  FROM e WINDOW w AS (PARTITION BY u ORDER BY ts, src_file, src_line)
), versions AS (
  SELECT u, CAST(row_number() OVER (PARTITION BY u ORDER BY ts, src_file, src_line) AS INTEGER) AS version, ts, f, l, g, v FROM m WHERE starts
), p AS (
  SELECT src_file, src_line, ts, TRY_CAST(userId AS INTEGER) AS u FROM stamped_log WHERE page = 'NextSong'
), best AS (
  SELECT p.src_file, p.src_line, max(version) AS version FROM p JOIN versions x ON x.u = p.u AND x.ts <= p.ts GROUP BY ALL
)
SELECT p.src_file, p.src_line, make_timestamp(p.ts * 1000) AS start_time, p.u AS user_id, b.version,
       make_timestamp(x.ts * 1000) AS valid_from, x.f AS first_name, x.l AS last_name, x.g AS gender, x.v AS level
FROM p LEFT JOIN best b USING (src_file, src_line) LEFT JOIN versions x ON x.u = p.u AND x.version = b.version
