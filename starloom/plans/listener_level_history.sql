-- Periods of equal subscription level per listener, over every event of the log.
WITH moments AS (
  SELECT CAST(userId AS BIGINT) AS user_id, ts, min(level) AS level
  FROM listen_events
  WHERE userId <> ''
  GROUP BY ALL
), marked AS (
  SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts) AS before
  FROM moments
), periods AS (
  SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from
  FROM marked
  WHERE before IS DISTINCT FROM level
)
SELECT user_id, level, valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM periods
WINDOW w AS (PARTITION BY user_id ORDER BY valid_from)
