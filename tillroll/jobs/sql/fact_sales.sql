SELECT l.order_item_id, l.order_id, c.customer_id AS customer_key, s.store_id AS store_key,
    p.product_id AS product_key, strftime(o.order_date, '%Y%m%d')::INT AS date_key,
    l.quantity, l.unit_price, l.amount::DOUBLE AS line_total
FROM unique_lines l
LEFT JOIN unique_orders o ON o.order_id = l.order_id
LEFT JOIN products p ON p.product_id = l.product_id
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN customers c ON c.customer_id = o.customer_id
