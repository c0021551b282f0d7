SELECT l.order_item_id, l.order_id, l.recorded_at
FROM unique_lines l ANTI JOIN store_orders o ON o.order_id = l.order_id
    AND o.recorded_at BETWEEN l.recorded_at - INTERVAL 60 MINUTE AND l.recorded_at + INTERVAL 60 MINUTE
