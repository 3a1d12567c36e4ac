-- Warehouse star play facts: one row per exact catalog match.
WITH wh_fact AS (
  SELECT row_number() OVER (ORDER BY p.ts, p.log_file, p.line_no, s.song_id, s.artist_id, s.file_path, s.record_no) AS songplay_id,
         CAST(strftime(make_timestamp((p.ts - p.ts % 1000) * 1000), '%Y%m%d%H%M%S') AS BIGINT) AS start_time,
         CAST(NULLIF(p.userId, '') AS BIGINT) AS user_id, s.song_id, s.artist_id, CAST(p.sessionId AS BIGINT) AS session_id,
         p.location, p.userAgent AS user_agent
  FROM listen_events p JOIN song_files s ON p.song = s.title AND p.artist = s.artist_name AND p.length = s.duration
  WHERE p.page = 'NextSong')
SELECT * FROM wh_fact
