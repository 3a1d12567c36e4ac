-- Typed copy of every song-catalog record.
SELECT file_path, CAST(record_no AS INTEGER) AS record_no, CAST(num_songs AS INTEGER) AS num_songs, artist_id,
       artist_latitude, artist_longitude, artist_location, artist_name, song_id, title, duration,
       CAST(year AS INTEGER) AS year
FROM song_files
