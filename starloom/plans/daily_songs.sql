-- Daily star songs.
WITH d_songs AS (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,0)) AS duration FROM song_files)
SELECT * FROM d_songs
