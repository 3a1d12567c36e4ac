-- The busiest (user, session) of the lookup, in item order.
WITH user_session AS (
  SELECT user_id, session_id, item_in_session, artist, song, username FROM (
    SELECT CAST(NULLIF(userId, '') AS INTEGER) AS user_id, CAST(NULLIF(sessionId, '') AS INTEGER) AS session_id, CAST(NULLIF(itemInSession, '') AS INTEGER) AS item_in_session,
           artist, song, firstName || ' ' || lastName AS username,
           row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS INTEGER), CAST(NULLIF(sessionId, '') AS INTEGER), CAST(NULLIF(itemInSession, '') AS INTEGER)
                              ORDER BY csv_file DESC, line_no DESC) AS rn
    FROM csv_event_rows WHERE artist <> '') WHERE rn = 1),
busiest AS (SELECT user_id, session_id FROM user_session GROUP BY 1, 2
            ORDER BY count(*) DESC, user_id ASC NULLS FIRST, session_id ASC NULLS FIRST LIMIT 1)
SELECT item_in_session, artist, song, username FROM user_session JOIN busiest USING (user_id, session_id)
ORDER BY item_in_session ASC NULLS FIRST
