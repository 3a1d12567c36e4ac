-- Lake time: one row per play.
SELECT ts AS start_time, strftime(make_timestamp((ts - ts % 1000) * 1000), '%Y-%m-%d %H:%M:%S') AS datetime, CAST(hour(make_timestamp((ts - ts % 1000) * 1000)) AS INTEGER) AS hour,
       CAST(day(make_timestamp((ts - ts % 1000) * 1000)) AS INTEGER) AS day, CAST(weekofyear(make_timestamp((ts - ts % 1000) * 1000)) AS INTEGER) AS week, CAST(month(make_timestamp((ts - ts % 1000) * 1000)) AS INTEGER) AS month,
       CAST(year(make_timestamp((ts - ts % 1000) * 1000)) AS INTEGER) AS year
FROM listen_events WHERE page = 'NextSong'
