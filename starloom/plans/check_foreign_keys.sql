-- Orphan references in the upsert star.
WITH songs AS (
  SELECT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration
  FROM (SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1),
artists AS (
  SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
         artist_longitude AS longitude
  FROM (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY file_path, record_no) AS rn
        FROM song_files WHERE record_no = 0) WHERE rn = 1),
tuples AS (
  SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, log_file,
         min(line_no) AS first_line
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
  GROUP BY ALL),
names AS (
  SELECT user_id, first_name, last_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_file, first_line) AS rn FROM tuples) WHERE rn = 1),
levels AS (
  SELECT user_id, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_file DESC, first_line DESC) AS rn FROM tuples) WHERE rn = 1),
users AS (SELECT n.user_id, n.first_name, n.last_name, n.gender, l.level FROM names n JOIN levels l USING (user_id)),
time AS (
  SELECT make_timestamp(ts * 1000) AS start_time, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
         CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day, CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
         CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
         dayname(make_timestamp(ts * 1000)) AS weekday
  FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong')),
lookup AS (
  SELECT s.title, a.name AS artist_name, s.duration, min(s.song_id) AS song_id, arg_min(s.artist_id, s.song_id) AS artist_id
  FROM songs s JOIN artists a ON s.artist_id = a.artist_id GROUP BY 1, 2, 3),
songplays AS (
  SELECT row_number() OVER (ORDER BY p.log_file, p.line_no) AS songplay_id, make_timestamp(p.ts * 1000) AS start_time,
         CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id, p.level, l.song_id, l.artist_id,
         CAST(p.sessionId AS BIGINT) AS session_id, p.location, p.userAgent AS user_agent
  FROM listen_events p JOIN lookup l ON p.song = l.title AND p.artist = l.artist_name AND p.length = l.duration
  WHERE p.page = 'NextSong'),
counts AS (
  SELECT 'songs.artist_id' AS subject, count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)) AS observed FROM songs
  UNION ALL SELECT 'songplays.song_id', count(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM songs)) FROM songplays
  UNION ALL SELECT 'songplays.artist_id', count(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM artists)) FROM songplays
  UNION ALL SELECT 'songplays.user_id', count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM users)) FROM songplays
  UNION ALL SELECT 'songplays.start_time', count(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM time)) FROM songplays)
SELECT 'foreign_key' AS "check", subject, CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM counts
