-- Daily star play facts over the whole log.
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(make_timestamp((p.ts - p.ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S')) AS playid,
       make_timestamp((p.ts - p.ts % 1000) * 1000) AS start_time, CAST(NULLIF(p.userId, '') AS BIGINT) AS userid, p.level,
       s.song_id AS songid, s.artist_id AS artistid, CAST(p.sessionId AS BIGINT) AS sessionid, p.location,
       p.userAgent AS user_agent
FROM listen_events p LEFT JOIN song_files s
  ON p.song = s.title AND p.artist = s.artist_name
 AND CAST(CAST(p.length AS VARCHAR) AS DECIMAL(18,0)) = CAST(CAST(s.duration AS VARCHAR) AS DECIMAL(18,0))
WHERE p.page = 'NextSong'
