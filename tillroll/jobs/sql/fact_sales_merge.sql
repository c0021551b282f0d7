SELECT order_item_id, order_id, product_id, order_date, quantity, unit_price, amount::DOUBLE AS line_total,
    update_id AS last_update_id
FROM corrected_lines LEFT JOIN unique_orders USING (order_id)
