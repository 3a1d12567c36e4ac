-- Row-count and null-id gate over the daily dimensions.
WITH d_songs AS (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year,
         CAST(CAST(duration AS VARCHAR) AS DECIMAL(18,0)) AS duration FROM song_files),
d_artists AS (
  SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
         CAST(CAST(artist_latitude AS VARCHAR) AS DECIMAL(18,0)) AS latitude,
         CAST(CAST(artist_longitude AS VARCHAR) AS DECIMAL(18,0)) AS longitude FROM song_files),
d_users AS (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''),
d_fact AS (SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts - p.ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
       make_timestamp((p.ts - p.ts % 1000) * 1000) AS start_time, CAST(NULLIF(p.userId, '') AS BIGINT) AS userid, p.level,
       s.song_id AS songid, s.artist_id AS artistid, CAST(p.sessionId AS BIGINT) AS sessionid, p.location,
       p.userAgent AS user_agent
FROM listen_events p LEFT JOIN song_files s
  ON p.song = s.title AND p.artist = s.artist_name
 AND CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,0)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,0))
WHERE p.page = 'NextSong'),
d_time AS (
  SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
         CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS VARCHAR) AS month,
         CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS VARCHAR) AS weekday
  FROM d_fact),
c AS (
  SELECT 'row_count' AS "check", 'songs' AS subject, count(*) AS observed FROM d_songs
  UNION ALL SELECT 'null_id', 'songs', count(*) FILTER (WHERE song_id IS NULL) FROM d_songs
  UNION ALL SELECT 'row_count', 'artists', count(*) FROM d_artists
  UNION ALL SELECT 'null_id', 'artists', count(*) FILTER (WHERE artist_id IS NULL) FROM d_artists
  UNION ALL SELECT 'row_count', 'users', count(*) FROM d_users
  UNION ALL SELECT 'null_id', 'users', count(*) FILTER (WHERE user_id IS NULL) FROM d_users
  UNION ALL SELECT 'row_count', 'time', count(*) FROM d_time)
SELECT "check", subject, CAST(observed AS BIGINT) AS observed,
       CASE WHEN "check" = 'row_count' THEN observed <> 0 ELSE observed = 0 END AS passed
FROM c
