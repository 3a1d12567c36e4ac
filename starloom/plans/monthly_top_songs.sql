-- Every month's top five titles by distinct listeners.
WITH wh_songs AS (
  SELECT song_id, title, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,2)) AS duration, CAST(year AS INTEGER) AS year, artist_id
  FROM song_files),
wh_time AS (
  SELECT CAST(strftime(sec, '%Y%m%d%H%M%S') AS BIGINT) AS start_time, CAST(hour(sec) AS INTEGER) AS hour,
         CAST(day(sec) AS INTEGER) AS day, CAST(weekofyear(sec) AS INTEGER) AS week, CAST(month(sec) AS INTEGER) AS month,
         CAST(year(sec) AS INTEGER) AS year, dayofweek(sec) NOT IN (0, 6) AS is_weekday
  FROM (SELECT make_timestamp((ts - ts % 1000) * 1000) AS sec FROM listen_events WHERE page = 'NextSong')),
wh_fact AS (
  SELECT row_number() OVER (ORDER BY p.ts, p.log_file, p.line_no, s.song_id, s.artist_id, s.file_path, s.record_no) AS songplay_id,
         CAST(strftime(make_timestamp((p.ts - p.ts % 1000) * 1000), '%Y%m%d%H%M%S') AS BIGINT) AS start_time,
         CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id, s.song_id, s.artist_id, CAST(p.sessionId AS BIGINT) AS session_id,
         p.location, p.userAgent AS user_agent
  FROM listen_events p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong'),
pairs AS (
  SELECT DISTINCT t.year, t.month, s.title, f.user_id
  FROM wh_fact f JOIN (SELECT DISTINCT start_time, year, month FROM wh_time) t ON f.start_time = t.start_time
  JOIN wh_songs s ON f.song_id = s.song_id ),
counts AS (SELECT year, month, title, count(*) AS listeners FROM pairs GROUP BY 1, 2, 3),
ranked AS (SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY listeners DESC, title) AS rank FROM counts)
SELECT year, month, CAST(rank AS INTEGER) AS rank, title, listeners FROM ranked WHERE rank <= 5
