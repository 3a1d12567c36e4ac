-- Rows kept per month batch and feed, zero for a missing feed.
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
grid AS (SELECT b.batch_id, f.feed FROM (SELECT DISTINCT batch_id FROM batched) b,
         (VALUES ('multi'), ('electronics'), ('jewelry')) f(feed)),
n AS (SELECT batch_id, feed, count(*) AS observed FROM kept GROUP BY 1, 2)
SELECT 'not_empty' AS "check", g.feed || '/' || g.batch_id AS subject, CAST(coalesce(n.observed, 0) AS BIGINT) AS observed,
       coalesce(n.observed, 0) > 0 AS passed
FROM grid g LEFT JOIN n USING (batch_id, feed)
