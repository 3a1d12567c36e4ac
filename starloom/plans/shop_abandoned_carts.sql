-- Products carted but not bought in the same session, with the latest carting's shopper and price.
WITH typed AS (
  SELECT user_session, CAST(NULLIF(product_id, '') AS DECIMAL(25,0)) AS product_id, CAST(NULLIF(user_id, '') AS DECIMAL(25,0)) AS user_id,
         CAST(NULLIF(price, '') AS DECIMAL(10,2)) AS price, event_type,
         strptime(regexp_replace(event_time, '\s*UTC$', ''), '%Y-%m-%d %H:%M:%S') AS event_time
  FROM shop_behavior WHERE user_session <> ''),
carted AS (
  SELECT *, row_number() OVER (PARTITION BY user_session, product_id ORDER BY event_time DESC, price DESC, user_id) AS place
  FROM typed WHERE event_type = 'cart' AND user_id IS NOT NULL AND price IS NOT NULL)
SELECT user_session, product_id, user_id, event_time AS last_carted, price FROM carted c
WHERE place = 1 AND NOT EXISTS (
  SELECT 1 FROM typed t WHERE t.event_type = 'purchase' AND t.user_session = c.user_session AND t.product_id = c.product_id)
