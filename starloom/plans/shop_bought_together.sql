-- Products in the same order, per purchase feed.
WITH held AS (
  SELECT DISTINCT 'electronics' AS feed, CAST(NULLIF(order_id, '') AS DECIMAL(25,0)) AS o, CAST(NULLIF(product_id, '') AS DECIMAL(25,0)) AS p FROM shop_electronics
  UNION
  SELECT DISTINCT 'jewelry', CAST(NULLIF(order_id, '') AS DECIMAL(25,0)), CAST(NULLIF(product_id, '') AS DECIMAL(25,0)) FROM shop_jewelry
), orders AS (
  SELECT feed, p, count(*) AS n FROM held WHERE o IS NOT NULL GROUP BY feed, p
)
SELECT a.feed, a.p AS product_a, b.p AS product_b, count(*) AS orders, any_value(x.n) AS orders_a, any_value(y.n) AS orders_b
FROM held a JOIN held b ON a.feed = b.feed AND a.o = b.o AND a.p < b.p
JOIN orders x ON x.feed = a.feed AND x.p = a.p JOIN orders y ON y.feed = b.feed AND y.p = b.p
GROUP BY a.feed, a.p, b.p
