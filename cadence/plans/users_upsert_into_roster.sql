-- Roster merged with the log's users: new users inserted, known users' level updated.
WITH p AS (
  SELECT TRY_CAST(userId AS BIGINT) AS user_id, firstName, lastName, gender, level, ts, src_file, src_line
  FROM log_feed WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), f AS (
  SELECT user_id, firstName AS first_name, lastName AS last_name, gender FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, src_file, src_line) = 1
), l AS (
  SELECT user_id, level FROM p
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, src_file DESC, src_line DESC) = 1
), batch AS (SELECT * FROM f JOIN l USING (user_id))
SELECT coalesce(r.user_id, b.user_id) AS user_id,
       CASE WHEN r.user_id IS NOT NULL THEN r.first_name ELSE b.first_name END AS first_name,
       CASE WHEN r.user_id IS NOT NULL THEN r.last_name ELSE b.last_name END AS last_name,
       CASE WHEN r.user_id IS NOT NULL THEN r.gender ELSE b.gender END AS gender,
       CASE WHEN b.user_id IS NOT NULL THEN b.level ELSE r.level END AS level
FROM user_roster r FULL OUTER JOIN batch b ON r.user_id = b.user_id
