-- Most plays running at one moment of every hour: the count can only peak where the hour or a play starts.
WITH runs AS (
  SELECT ts, ts + CAST(CAST(CAST(length AS VARCHAR) AS DECIMAL(18,0)) AS BIGINT) * 1000 AS until
  FROM (SELECT DISTINCT * EXCLUDE (log_file, line_no) FROM listen_events WHERE page = 'NextSong' AND length IS NOT NULL)
), moments AS (
  SELECT DISTINCT ts AS moment FROM runs WHERE until > ts
  UNION
  SELECT DISTINCT (until - 1) // 3600000 * 3600000 FROM runs WHERE until > ts AND (until - 1) // 3600000 > ts // 3600000
), running AS (
  SELECT moment, count(*) AS n FROM moments JOIN runs ON runs.ts <= moment AND moment < runs.until GROUP BY moment
)
SELECT make_timestamp(moment // 3600000 * 3600000000) AS hour, max(n) AS peak, make_timestamp(min_by(moment, row(-n, moment)) * 1000) AS peak_at
FROM running GROUP BY moment // 3600000
