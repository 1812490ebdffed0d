-- Dimension key values that are NULL or repeated.
WITH dp AS (SELECT p.product_id FROM products p
            LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
            LEFT JOIN departments d ON d.department_id = p.department_id),
dc AS (SELECT user_id FROM shop_orders GROUP BY user_id),
dt AS (SELECT DISTINCT order_dow * 100 + order_hour_of_day AS time_id, order_dow, order_hour_of_day FROM shop_orders)
SELECT 'dim_product' AS table_name, CAST(product_id AS VARCHAR) AS key_value, count(*) AS row_count
FROM dp GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_customer', CAST(user_id AS VARCHAR), count(*) FROM dc GROUP BY user_id HAVING user_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'dim_time', CAST(time_id AS VARCHAR), count(*) FROM dt GROUP BY time_id HAVING time_id IS NULL OR count(*) > 1
