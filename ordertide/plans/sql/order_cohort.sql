-- Event fields of orders by customers with id at most 200.
SELECT order_id, user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order
FROM shop_orders WHERE user_id <= 200
