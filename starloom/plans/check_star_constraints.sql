-- Not-null, primary-key and text-length violations of the daily star.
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
  SELECT 'null_value' AS "check", 'songs.song_id' AS subject, count(*) FILTER (WHERE song_id IS NULL) AS observed FROM d_songs
  UNION ALL SELECT 'null_value', 'artists.artist_id', count(*) FILTER (WHERE artist_id IS NULL) FROM d_artists
  UNION ALL SELECT 'null_value', 'users.user_id', count(*) FILTER (WHERE user_id IS NULL) FROM d_users
  UNION ALL SELECT 'null_value', 'time.start_time', count(*) FILTER (WHERE start_time IS NULL) FROM d_time
  UNION ALL SELECT 'null_value', 'songplays.playid', count(*) FILTER (WHERE playid IS NULL) FROM d_fact
  UNION ALL SELECT 'null_value', 'songplays.start_time', count(*) FILTER (WHERE start_time IS NULL) FROM d_fact
  UNION ALL SELECT 'null_value', 'songplays.userid', count(*) FILTER (WHERE userid IS NULL) FROM d_fact
  UNION ALL SELECT 'duplicate_key', 'songs.song_id', count(*) FROM (SELECT song_id FROM d_songs GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_key', 'users.user_id', count(*) FROM (SELECT user_id FROM d_users GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_key', 'time.start_time', count(*) FROM (SELECT start_time FROM d_time GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'duplicate_key', 'songplays.playid', count(*) FROM (SELECT playid FROM d_fact GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'too_long', 'songs', count(*) FILTER (WHERE coalesce(length(song_id) > 256, false) OR coalesce(length(title) > 256, false) OR coalesce(length(artist_id) > 256, false)) FROM d_songs
  UNION ALL SELECT 'too_long', 'artists', count(*) FILTER (WHERE coalesce(length(artist_id) > 256, false) OR coalesce(length(name) > 256, false) OR coalesce(length(location) > 256, false)) FROM d_artists
  UNION ALL SELECT 'too_long', 'users', count(*) FILTER (WHERE coalesce(length(first_name) > 256, false) OR coalesce(length(last_name) > 256, false) OR coalesce(length(gender) > 256, false) OR coalesce(length(level) > 256, false)) FROM d_users
  UNION ALL SELECT 'too_long', 'time', count(*) FILTER (WHERE coalesce(length(month) > 256, false) OR coalesce(length(weekday) > 256, false)) FROM d_time
  UNION ALL SELECT 'too_long', 'songplays', count(*) FILTER (WHERE coalesce(length(playid) > 256, false) OR coalesce(length(level) > 256, false) OR coalesce(length(songid) > 256, false) OR coalesce(length(artistid) > 256, false) OR coalesce(length(location) > 256, false) OR coalesce(length(user_agent) > 256, false)) FROM d_fact)
SELECT "check", subject, CAST(observed AS BIGINT) AS observed, observed = 0 AS passed FROM c
