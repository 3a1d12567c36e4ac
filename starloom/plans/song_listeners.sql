-- Users who played 'Glass Harbor Lights'.
WITH song_user AS (
  SELECT song, user_id, username FROM (
    SELECT song, CAST(NULLIF(userId, '') AS INTEGER) AS user_id, firstName || ' ' || lastName AS username,
           row_number() OVER (PARTITION BY song, CAST(NULLIF(userId, '') AS INTEGER) ORDER BY csv_file DESC, line_no DESC) AS rn
    FROM csv_event_rows WHERE artist <> '') WHERE rn = 1)
SELECT user_id, username FROM song_user WHERE song = 'Glass Harbor Lights' ORDER BY user_id ASC NULLS FIRST
