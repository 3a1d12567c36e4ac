-- Per registration month and later month with plays: users, those playing, and their share.
WITH users AS (
  SELECT CAST(userId AS BIGINT) AS user_id, CAST(date_trunc('month', make_timestamp(CAST(min(registration) AS BIGINT) * 1000)) AS DATE) AS registration_month
  FROM listen_events WHERE userId <> '' GROUP BY 1 HAVING min(registration) IS NOT NULL),
plays AS (
  SELECT DISTINCT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS play_month
  FROM listen_events WHERE page = 'NextSong'),
months AS (SELECT DISTINCT play_month FROM plays)
SELECT u.registration_month, m.play_month, count(DISTINCT u.user_id) AS users, count(DISTINCT p.user_id) AS playing,
       count(DISTINCT p.user_id) / count(DISTINCT u.user_id) AS share
FROM users u JOIN months m ON m.play_month > u.registration_month
LEFT JOIN plays p ON p.user_id = u.user_id AND p.play_month = m.play_month
GROUP BY 1, 2
