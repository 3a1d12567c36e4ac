-- Warehouse star songs.
WITH wh_songs AS (
  SELECT song_id, title, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,2)) AS duration, CAST(year AS INTEGER) AS year, artist_id
  FROM song_files)
SELECT * FROM wh_songs
