-- One row per distinct event second of the cleaned feeds.
WITH staged AS (
  SELECT 'multi' AS feed, source_file, event_time, event_type, CAST(NULL AS DECIMAL(25,0)) AS order_id,
         CAST(NULLIF(product_id, '') AS DECIMAL(25,0)) AS product_id, CAST(NULL AS SMALLINT) AS quantity,
         CAST(NULLIF(category_id, '') AS DECIMAL(25,0)) AS category_id, category_code, brand, CAST(NULLIF(price, '') AS DECIMAL(10,2)) AS price,
         CAST(NULLIF(user_id, '') AS DECIMAL(25,0)) AS user_id, user_session
  FROM shop_behavior
  UNION ALL
  SELECT 'electronics', source_file, event_time, NULL, CAST(NULLIF(order_id, '') AS DECIMAL(25,0)), CAST(NULLIF(product_id, '') AS DECIMAL(25,0)),
         NULL, CAST(NULLIF(category_id, '') AS DECIMAL(25,0)), category_code, brand, CAST(NULLIF(price, '') AS DECIMAL(10,2)),
         CAST(NULLIF(user_id, '') AS DECIMAL(25,0)), NULL
  FROM shop_electronics
  UNION ALL
  SELECT 'jewelry', source_file, event_time, NULL, CAST(NULLIF(order_id, '') AS DECIMAL(25,0)), CAST(NULLIF(product_id, '') AS DECIMAL(25,0)),
         CAST(NULLIF(quantity, '') AS SMALLINT), CAST(NULLIF(category_id, '') AS DECIMAL(25,0)), category_code, brand,
         CAST(NULLIF(price, '') AS DECIMAL(10,2)), CAST(NULLIF(user_id, '') AS DECIMAL(25,0)), NULL
  FROM shop_jewelry),
batched AS (SELECT *, regexp_extract(source_file, '([^/]+)-c\d+\.[^./]+$', 1) AS batch_id FROM staged),
kept AS (SELECT * FROM batched WHERE user_id IS NOT NULL AND price IS NOT NULL),
secs AS (SELECT DISTINCT strptime(regexp_replace(event_time, '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S') AS ts FROM kept)
SELECT CAST(strftime(ts, '%Y%m%d%H%M%S') AS BIGINT) AS ts1, ts, CAST(minute(ts) AS INTEGER) AS minutes,
       CAST(hour(ts) AS INTEGER) AS hour, CAST(day(ts) AS INTEGER) AS day, CAST(weekofyear(ts) AS INTEGER) AS week,
       dayofweek(ts) NOT IN (0, 6) AS is_weekday, CAST(month(ts) AS INTEGER) AS month,
       CAST(quarter(ts) AS INTEGER) AS quarter, CAST(year(ts) AS INTEGER) AS year
FROM secs
