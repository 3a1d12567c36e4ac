-- Each song file's record with the smallest position.
SELECT file_path, song_id, artist_id, artist_name, artist_location, artist_latitude, artist_longitude, title, duration, year
FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY record_no) AS rn FROM song_files)
WHERE rn = 1
