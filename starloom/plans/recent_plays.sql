-- Five newest distinct (song, artist, location, user, subscription) combinations.
WITH wh_songs AS (
  SELECT song_id, title, CAST(CAST(duration AS VARCHAR) AS DECIMAL(10,2)) AS duration, CAST(year AS INTEGER) AS year, artist_id
  FROM song_files),
wh_artists AS (
  SELECT artist_id, artist_name AS name, CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(5,2)) AS latitude,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(5,2)) AS longitude, artist_location AS location
  FROM (SELECT DISTINCT artist_id, artist_name, artist_latitude, artist_longitude, artist_location FROM song_files)),
wh_users AS (
  SELECT user_id, first_name, last_name, gender, level FROM (
    SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
           row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS BIGINT) ORDER BY ts DESC, firstName ASC NULLS FIRST, lastName ASC NULLS FIRST,
                              gender ASC NULLS FIRST, level ASC NULLS FIRST) AS rn
    FROM listen_events WHERE userId IS NOT NULL AND userId <> '') WHERE rn = 1),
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
  WHERE p.page = 'NextSong')
SELECT s.title AS song_title, a.name AS artist_name, f.location AS user_location,
       u.first_name || ' ' || u.last_name AS user_name, CASE WHEN u.level = 'paid' THEN 'Yes' ELSE 'No' END AS subscribed,
       max(f.start_time) AS last_played
FROM wh_fact f JOIN wh_songs s ON f.song_id = s.song_id JOIN wh_artists a ON f.artist_id = a.artist_id
JOIN wh_users u ON f.user_id = u.user_id JOIN wh_time t ON f.start_time = t.start_time
GROUP BY 1, 2, 3, 4, 5
ORDER BY last_played DESC, song_title ASC NULLS FIRST, artist_name ASC NULLS FIRST, user_location ASC NULLS FIRST,
         user_name ASC NULLS FIRST, subscribed ASC NULLS FIRST
LIMIT 5
