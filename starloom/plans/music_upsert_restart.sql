-- Upsert star users: first-seen names, level of the last applied tuple.
WITH tuples AS (
  SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level, log_file,
         min(line_no) AS first_line
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> ''
  GROUP BY ALL),
names AS (
  SELECT user_id, first_name, last_name, gender FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_file, first_line) AS rn FROM tuples) WHERE rn = 1),
levels AS (
  SELECT user_id, level FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY log_file DESC, first_line DESC) AS rn FROM tuples) WHERE rn = 1),
users AS (SELECT n.user_id, n.first_name, n.last_name, n.gender, l.level FROM names n JOIN levels l USING (user_id))
SELECT * FROM users
