-- Upsert star artists: first record per id among files' first records.
WITH artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1)
SELECT * FROM artists
