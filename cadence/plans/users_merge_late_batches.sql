-- Roster users keep their names and, unless a play is later than loaded_at, their level; others come from their plays.
WITH p AS (
  SELECT TRY_CAST(userId AS INTEGER)::BIGINT AS user_id, firstName, lastName, gender, level, ts, src_file, src_line
  FROM log_feed WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), f AS (
  SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) = 1
), l AS (
  SELECT user_id, level, make_timestamp(ts * 1000) AS at FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_file DESC, src_line DESC) = 1
)
SELECT coalesce(r.user_id, f.user_id) AS user_id,
       CASE WHEN r.user_id IS NULL THEN f.firstName ELSE r.first_name END AS first_name,
       CASE WHEN r.user_id IS NULL THEN f.lastName ELSE r.last_name END AS last_name,
       CASE WHEN r.user_id IS NULL THEN f.gender ELSE r.gender END AS gender,
       CASE WHEN r.user_id IS NULL OR l.at > r.loaded_at::TIMESTAMP THEN l.level ELSE r.level END AS level,
       CASE WHEN r.user_id IS NULL OR l.at > r.loaded_at::TIMESTAMP THEN l.at ELSE r.loaded_at::TIMESTAMP END AS level_since
FROM user_roster r FULL OUTER JOIN (f JOIN l USING (user_id)) ON r.user_id = f.user_id
