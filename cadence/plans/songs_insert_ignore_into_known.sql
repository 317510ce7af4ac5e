-- Known songs plus first-wins feed songs whose id is not stored.
WITH incoming AS (
  SELECT song_id, title, artist_id, year, duration FROM song_feed WHERE song_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
)
SELECT song_id, title, artist_id, year, duration FROM known_songs
UNION ALL
SELECT * FROM incoming WHERE song_id NOT IN (SELECT song_id FROM known_songs)
