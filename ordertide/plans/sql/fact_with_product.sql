-- Fact lines joined with the product dimension; unknown products drop out.
WITH lines AS (
  SELECT order_id, product_id, reordered FROM order_lines_prior
  UNION ALL
  SELECT order_id, product_id, reordered FROM order_lines_train),
fact AS (SELECT l.order_id, o.user_id, l.product_id, l.reordered
         FROM lines l JOIN shop_orders o ON o.order_id = l.order_id),
dim AS (SELECT p.product_id, p.product_name, a.aisle, d.department
        FROM products p LEFT JOIN aisles a ON a.aisle_id = p.aisle_id
        LEFT JOIN departments d ON d.department_id = p.department_id)
SELECT f.order_id, f.user_id, f.product_id, f.reordered, dim.product_name, dim.aisle, dim.department
FROM fact f JOIN dim ON dim.product_id = f.product_id
