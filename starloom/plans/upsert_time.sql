-- Upsert star time: unique play timestamps.
WITH time AS (
  SELECT make_timestamp(ts * 1000) AS start_time, CAST(hour(make_timestamp(ts * 1000)) AS INTEGER) AS hour,
         CAST(day(make_timestamp(ts * 1000)) AS INTEGER) AS day, CAST(weekofyear(make_timestamp(ts * 1000)) AS INTEGER) AS week,
         CAST(month(make_timestamp(ts * 1000)) AS INTEGER) AS month, CAST(year(make_timestamp(ts * 1000)) AS INTEGER) AS year,
         dayname(make_timestamp(ts * 1000)) AS weekday
  FROM (SELECT DISTINCT ts FROM listen_events WHERE page = 'NextSong'))
SELECT * FROM time
