-- Every song record with a dense record number in delivery order.
SELECT row_number() OVER (ORDER BY src_file, src_line) AS song_seq,
       num_songs, artist_id, artist_latitude, artist_longitude, artist_location, artist_name, song_id, title,
       duration, year
FROM song_feed
