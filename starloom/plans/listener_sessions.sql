-- Per user and session: plays, distinct titles, first and last play, span in seconds.
SELECT CAST(userId AS BIGINT) AS user_id, CAST(sessionId AS BIGINT) AS session_id, count(*) AS plays,
       count(DISTINCT song) AS titles, make_timestamp((min(ts) - min(ts) % 1000) * 1000) AS first_play,
       make_timestamp((max(ts) - max(ts) % 1000) * 1000) AS last_play,
       CAST(trunc((max(ts) - min(ts)) / 1000) AS BIGINT) AS span_seconds
FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
GROUP BY CAST(userId AS BIGINT), sessionId
