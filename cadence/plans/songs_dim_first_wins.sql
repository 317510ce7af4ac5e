-- First record per song id in delivery order.
SELECT song_id, title, artist_id, year, duration FROM song_feed WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY src_file, src_line) = 1
