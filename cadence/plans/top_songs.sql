-- Ten most played matched songs: plays of users with an id, looked up in first-wins songs and artists.
WITH plays AS (
  SELECT song, artist, length FROM log_feed
  WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
), songs AS (
  SELECT song_id, title, artist_id, duration FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), artists AS (
  SELECT artist_id, artist_name FROM song_feed WHERE artist_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY src_file, src_line) = 1
), cand AS (
  SELECT s.title, a.artist_name, s.duration, min(s.song_id) AS song_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id
  GROUP BY 1, 2, 3
), per_song AS (
  SELECT c.song_id, count(*) AS plays FROM plays p
  JOIN cand c ON p.song = c.title AND p.artist = c.artist_name AND p.length = c.duration
  GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY plays DESC, ps.song_id) AS INTEGER) AS rank, ps.song_id, s.title, plays
FROM per_song ps LEFT JOIN songs s USING (song_id)
ORDER BY plays DESC, ps.song_id LIMIT 10
