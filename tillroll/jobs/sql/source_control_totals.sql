SELECT (SELECT count(*) FROM stores) AS store_rows, (SELECT count(*) FROM products) AS product_rows,
    (SELECT count(*) FROM customers) AS customer_rows, (SELECT count(*) FROM store_orders) AS order_rows,
    (SELECT count(*) FROM order_items) AS line_rows,
    (SELECT coalesce(sum(line_total::DECIMAL(28, 2)), 0)::DOUBLE FROM order_items) AS delivered_total,
    (SELECT coalesce(sum(line_total::DECIMAL(28, 2)), 0)::DOUBLE FROM unique_lines) AS deduplicated_total
