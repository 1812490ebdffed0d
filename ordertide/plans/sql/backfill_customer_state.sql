-- Customer state rebuilt from the order history under the stream's validation rules.
SELECT user_id, count(*) AS order_count, max(order_number) AS last_order_number,
       CAST(coalesce(sum(days_since_prior_order), 0) AS DECIMAL(28,6)) AS gap_sum,
       count(days_since_prior_order) AS gap_count
FROM shop_orders
WHERE user_id IS NOT NULL AND order_number >= 1
  AND (days_since_prior_order IS NULL OR days_since_prior_order BETWEEN 0 AND 365)
GROUP BY user_id
