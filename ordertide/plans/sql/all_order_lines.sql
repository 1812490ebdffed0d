-- Prior and train lines stacked, duplicates kept.
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines_prior
UNION ALL
SELECT order_id, product_id, add_to_cart_order, reordered FROM order_lines_train
