-- Log rows delivered in the March 2024 folder.
SELECT * FROM log_feed WHERE starts_with(src_file, 'log_data/2024/03/')
