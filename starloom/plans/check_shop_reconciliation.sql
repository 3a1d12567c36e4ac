-- Per batch, per-feed distinct tuples summed against the batch's distinct tuples.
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
tuples AS (
  SELECT CAST(strftime(strptime(regexp_replace(event_time, '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S'), '%Y%m%d%H%M%S') AS BIGINT) AS ts,
         CASE WHEN feed = 'multi' THEN event_type ELSE 'NA' END AS event_type,
         coalesce(NULLIF(category_code, ''), 'Unknown') AS category_code, coalesce(NULLIF(brand, ''), 'Unknown') AS brand_name,
         price, user_id, CASE WHEN feed = 'multi' THEN user_session ELSE 'None' END AS user_session, feed, batch_id
  FROM kept),
per_feed AS (SELECT batch_id, count(*) AS feed_sum FROM (SELECT DISTINCT batch_id, feed, ts, event_type, category_code,
             brand_name, price, user_id, user_session FROM tuples) GROUP BY 1),
batch AS (SELECT batch_id, count(*) AS fact_rows FROM (SELECT DISTINCT batch_id, ts, event_type, category_code, brand_name,
          price, user_id, user_session FROM tuples) GROUP BY 1)
SELECT batch_id, feed_sum, fact_rows, feed_sum = fact_rows AS passed FROM per_feed JOIN batch USING (batch_id)
