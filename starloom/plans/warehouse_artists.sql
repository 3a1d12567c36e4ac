-- Warehouse star artists.
WITH wh_artists AS (
  SELECT artist_id, artist_name AS name, CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(5,2)) AS latitude,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(5,2)) AS longitude, artist_location AS location
  FROM (SELECT DISTINCT artist_id, artist_name, artist_latitude, artist_longitude, artist_location FROM song_files))
SELECT * FROM wh_artists
