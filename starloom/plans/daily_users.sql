-- Daily star users: one row per distinct tuple among plays.
WITH d_users AS (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '')
SELECT * FROM d_users
