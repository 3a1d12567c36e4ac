-- Lake users: newest play.
SELECT user_id, first_name, last_name, gender, level FROM (
  SELECT CAST(NULLIF(userId, '') AS BIGINT) AS user_id, firstName AS first_name, lastName AS last_name, gender, level,
         row_number() OVER (PARTITION BY CAST(NULLIF(userId, '') AS BIGINT) ORDER BY ts DESC, firstName ASC NULLS FIRST, lastName ASC NULLS FIRST,
                            gender ASC NULLS FIRST, level ASC NULLS FIRST) AS rn
  FROM listen_events WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '') WHERE rn = 1
