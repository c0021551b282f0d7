SELECT date_trunc('month', order_date)::DATE AS order_month, count(*) AS orders,
    count(*) FILTER (gap BETWEEN 1 AND 30) AS repeated_orders, repeated_orders / count(*) AS repeat_rate
FROM (
    SELECT order_date,
        lead(order_date) OVER (PARTITION BY customer_id ORDER BY order_date, order_id) - order_date AS gap
    FROM unique_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
GROUP BY 1
