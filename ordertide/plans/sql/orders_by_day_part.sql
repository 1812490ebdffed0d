-- Lines, distinct orders and reorder rate (percent, 1 place, half away from zero) per part of the day.
WITH lines AS (
  SELECT order_id, reordered FROM order_lines_prior
  UNION ALL
  SELECT order_id, reordered FROM order_lines_train),
f AS (SELECT l.order_id, l.reordered,
             CASE WHEN o.order_hour_of_day BETWEEN 5 AND 11 THEN 'morning'
                  WHEN o.order_hour_of_day BETWEEN 12 AND 17 THEN 'afternoon'
                  WHEN o.order_hour_of_day BETWEEN 18 AND 22 THEN 'evening'
                  ELSE 'night' END AS day_part
      FROM lines l JOIN shop_orders o ON o.order_id = l.order_id)
SELECT day_part, count(*) AS lines, count(DISTINCT order_id) AS orders,
       floor((2000 * sum(reordered)::HUGEINT + count(*)) / (2 * count(*))) / 10.0 AS reorder_pct
FROM f GROUP BY day_part
