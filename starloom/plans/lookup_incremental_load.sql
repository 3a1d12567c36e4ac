-- Lookup by session and item, last write wins.
WITH session_item AS (
  SELECT session_id, item_in_session, artist, song_title, song_length FROM (
    SELECT CAST(NULLIF(sessionId, '') AS INTEGER) AS session_id, CAST(NULLIF(itemInSession, '') AS INTEGER) AS item_in_session, artist, song AS song_title,
           CAST(NULLIF(length, '') AS FLOAT) AS song_length,
           row_number() OVER (PARTITION BY CAST(NULLIF(sessionId, '') AS INTEGER), CAST(NULLIF(itemInSession, '') AS INTEGER) ORDER BY csv_file DESC, line_no DESC) AS rn
    FROM csv_event_rows WHERE artist <> '') WHERE rn = 1)
SELECT * FROM session_item
