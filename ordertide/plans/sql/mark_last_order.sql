-- Every order row with the customer's highest order number.
SELECT user_id, order_number, days_since_prior_order,
       max(order_number) OVER (PARTITION BY user_id) AS last_order_number
FROM shop_orders
