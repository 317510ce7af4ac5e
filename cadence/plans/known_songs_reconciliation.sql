-- Songs whose stored row and first delivered row are not the same.
WITH f AS (
  SELECT song_id, title, artist_id, year, duration FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
), b AS (
  SELECT coalesce(k.song_id, f.song_id) AS song_id,
         CASE WHEN f.song_id IS NULL THEN 'only_stored' WHEN k.song_id IS NULL THEN 'only_in_feed' ELSE 'changed' END AS status,
         concat_ws(',', CASE WHEN k.title IS DISTINCT FROM f.title THEN 'title' END,
                   CASE WHEN k.artist_id IS DISTINCT FROM f.artist_id THEN 'artist_id' END,
                   CASE WHEN k.year IS DISTINCT FROM f.year THEN 'year' END,
                   CASE WHEN k.duration IS DISTINCT FROM f.duration THEN 'duration' END) AS differ
  FROM known_songs k FULL JOIN f ON k.song_id = f.song_id
)
SELECT song_id, status, CASE WHEN status = 'changed' THEN differ END AS changed_columns FROM b WHERE status <> 'changed' OR differ <> ''
