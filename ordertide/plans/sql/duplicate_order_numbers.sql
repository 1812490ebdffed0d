-- (user, order number) pairs on more than one row, and whether those rows are all identical.
SELECT user_id, order_number, count(*) AS row_count,
       count(DISTINCT (order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day, days_since_prior_order)) = 1 AS identical
FROM shop_orders GROUP BY user_id, order_number HAVING count(*) > 1
