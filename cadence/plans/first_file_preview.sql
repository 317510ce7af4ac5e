-- Lines 1..5 of the first log file.
SELECT * FROM log_feed WHERE src_file = (SELECT min(src_file) FROM log_feed) AND src_line <= 5
ORDER BY src_line
