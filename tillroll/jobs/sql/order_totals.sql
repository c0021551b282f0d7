SELECT order_id, customer_id, order_date, coalesce(sum(amount), 0)::DOUBLE AS order_revenue,
    coalesce(sum(quantity), 0)::BIGINT AS order_quantity
FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
