-- Daily star artists.
WITH d_artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,0)) AS latitude,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,0)) AS longitude FROM song_files)
SELECT * FROM d_artists
