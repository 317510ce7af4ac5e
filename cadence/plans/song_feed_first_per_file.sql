-- First line of every song file.
SELECT * EXCLUDE (src_line) FROM song_feed
QUALIFY row_number() OVER (PARTITION BY src_file ORDER BY src_line) = 1
