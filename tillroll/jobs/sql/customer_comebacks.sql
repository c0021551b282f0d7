SELECT customer_id, order_date AS comeback_date, (order_date - lag(order_date) OVER w)::INT AS idle_days,
    lead(order_date) OVER w AS next_order_date,
    coalesce(next_order_date - order_date <= 30, false) AS repeated_30d
FROM (SELECT DISTINCT customer_id, order_date FROM store_orders)
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
QUALIFY idle_days >= 90
