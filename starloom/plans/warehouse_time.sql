-- Warehouse star time: one row per play.
WITH wh_time AS (
  SELECT CAST(strftime(sec, '%Y%m%d%H%M%S') AS BIGINT) AS start_time, CAST(hour(sec) AS INTEGER) AS hour,
         CAST(day(sec) AS INTEGER) AS day, CAST(weekofyear(sec) AS INTEGER) AS week, CAST(month(sec) AS INTEGER) AS month,
         CAST(year(sec) AS INTEGER) AS year, dayofweek(sec) NOT IN (0, 6) AS is_weekday
  FROM (SELECT make_timestamp((ts - ts % 1000) * 1000) AS sec FROM listen_events WHERE page = 'NextSong'))
SELECT * FROM wh_time
