-- Upsert star songs: first record per id among files' first records.
WITH songs AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1)
SELECT * FROM songs
