-- Products by the share of baskets they have in common, five companions each.
WITH baskets AS (
  SELECT DISTINCT order_id, product_id
  FROM (SELECT order_id, product_id FROM order_lines_prior UNION ALL SELECT order_id, product_id FROM order_lines_train)
  WHERE order_id IN (SELECT order_id FROM shop_orders) AND product_id IN (SELECT product_id FROM products)),
sizes AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
measured AS (
  SELECT p.*, orders_together / (s.n + t.n - orders_together) AS overlap
  FROM pairs p JOIN sizes s ON s.product_id = p.product_id JOIN sizes t ON t.product_id = p.companion_id)
SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY overlap DESC, companion_id) AS rank,
       companion_id, orders_together, overlap
FROM measured QUALIFY rank <= 5
