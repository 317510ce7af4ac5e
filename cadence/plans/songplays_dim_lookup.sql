-- One row per play with a user id, smallest matching song id among first-wins dimensions, ids in log order.
WITH p AS (
  SELECT *, TRY_CAST(userId AS INTEGER) AS user_id FROM log_feed
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), songs AS (
  SELECT song_id, title, artist_id, duration FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), artists AS (
  SELECT artist_id, artist_name FROM song_feed WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
), cand AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS best
  FROM songs JOIN artists USING (artist_id) GROUP BY 1, 2, 3
)
SELECT row_number() OVER (ORDER BY p.ts, p.src_file, p.src_line) AS songplay_id,
       make_timestamp(p.ts * 1000) AS start_time, p.user_id, p.level, c.best.s AS song_id, c.best.a AS artist_id,
       p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
