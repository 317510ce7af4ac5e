-- Ten most played matched artists with distinct listeners.
WITH plays AS (
  SELECT song, artist, length, TRY_CAST(userId AS INTEGER) AS user_id FROM log_feed
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), songs AS (
  SELECT song_id, title, artist_id, duration FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), artists AS (
  SELECT artist_id, artist_name FROM song_feed WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
), cand AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS best
  FROM songs JOIN artists USING (artist_id)
  GROUP BY 1, 2, 3
), per_artist AS (
  SELECT c.best.a AS artist_id, count(*) AS plays, count(DISTINCT p.user_id) AS listeners FROM plays p
  JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, pa.artist_id) AS INTEGER) AS rank, pa.artist_id,
       a.artist_name AS name, plays, listeners
FROM per_artist pa LEFT JOIN artists a USING (artist_id)
ORDER BY plays DESC, pa.artist_id LIMIT 10
