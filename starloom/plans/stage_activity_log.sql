-- Typed copy of every activity-log row.
SELECT log_file, line_no, artist, auth, firstName AS first_name, gender,
       CAST(itemInSession AS SMALLINT) AS item_in_session, lastName AS last_name, CAST(length AS DOUBLE) AS length,
       level, location, method, page, CAST(trunc(registration) AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS session_id, song, CAST(status AS INTEGER) AS status, CAST(ts AS BIGINT) AS ts,
       userAgent AS user_agent, CAST(NULLIF(userId, '') AS BIGINT) AS user_id
FROM listen_events
