-- Every distinct category code split into three levels.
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
codes AS (SELECT DISTINCT coalesce(NULLIF(category_code, ''), 'Unknown') AS category_code FROM staged)
SELECT category_code,
       CASE WHEN category_code = 'Unknown' THEN 'Unknown' ELSE split_part(category_code, '.', 1) END AS category,
       CASE WHEN category_code = 'Unknown' THEN 'NA' ELSE split_part(category_code, '.', 2) END AS sub_cat1,
       CASE WHEN category_code = 'Unknown' THEN 'NA' ELSE split_part(category_code, '.', 3) END AS sub_cat2
FROM codes
