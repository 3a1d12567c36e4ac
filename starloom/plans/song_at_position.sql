-- Artist, title and length at the smallest session's smallest item.
WITH session_item AS (
  SELECT session_id, item_in_session, artist, song_title, song_length FROM (
    SELECT CAST(NULLIF(sessionId, '') AS INTEGER) AS session_id, CAST(NULLIF(itemInSession, '') AS INTEGER) AS item_in_session, artist, song AS song_title,
           CAST(NULLIF(length, '') AS FLOAT) AS song_length,
           row_number() OVER (PARTITION BY CAST(NULLIF(sessionId, '') AS INTEGER), CAST(NULLIF(itemInSession, '') AS INTEGER) ORDER BY csv_file DESC, line_no DESC) AS rn
    FROM csv_event_rows WHERE artist <> '') WHERE rn = 1),
pos AS (SELECT session_id, min(item_in_session) AS item_in_session FROM session_item
        WHERE session_id = (SELECT min(session_id) FROM session_item) GROUP BY 1)
SELECT artist, song_title, round(CAST(song_length AS DOUBLE), 4) AS song_length
FROM session_item JOIN pos USING (session_id, item_in_session)
