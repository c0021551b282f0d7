SELECT order_item_id, order_id, CASE
    WHEN order_id NOT IN (SELECT order_id FROM store_orders) THEN 'unknown_order'
    WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
    WHEN quantity IS NULL OR unit_price IS NULL OR line_total IS NULL THEN 'missing_value'
    WHEN abs(line_total - amount) > 0.005 THEN 'wrong_total'
    ELSE 'ok' END AS verdict
FROM unique_lines
