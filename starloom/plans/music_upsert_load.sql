-- Upsert star play facts: one lowest-id match per play, numbered by file and line.
WITH songs AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1),
lookup AS (
  SELECT s.title, a.name AS artist_name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY 1, 2, 3),
songplays AS (
  SELECT row_number() OVER (ORDER BY p.log_file, p.line_no) AS songplay_id, make_timestamp(p.ts * 1000) AS start_time,
         CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id, p.level, l.song_id, l.artist_id,
         CAST(p.sessionId AS BIGINT) AS session_id, p.location, p.userAgent AS user_agent
  FROM listen_events p JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
  WHERE p.page = 'NextSong')
SELECT * FROM songplays
