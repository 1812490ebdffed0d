-- Purchases and reorder rate (percent, 1 place, half away from zero) per product name and aisle.
WITH lines AS (
  SELECT order_id, product_id, reordered FROM order_lines_prior
  UNION ALL
  SELECT order_id, product_id, reordered FROM order_lines_train),
fp AS (SELECT p.product_name, a.aisle, l.reordered
       FROM lines l JOIN shop_orders o ON o.order_id = l.order_id
       JOIN products p ON p.product_id = l.product_id
       LEFT JOIN aisles a ON a.aisle_id = p.aisle_id)
SELECT product_name, aisle, count(*) AS purchases,
       floor((2000 * sum(reordered)::HUGEINT + count(*)) / (2 * count(*))) / 10.0 AS reorder_pct
FROM fp GROUP BY product_name, aisle
