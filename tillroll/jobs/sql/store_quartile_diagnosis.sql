SELECT *, revenue / orders AS avg_order_revenue,
    orders / sum(orders) OVER (PARTITION BY performance_label) AS order_share
FROM (
    SELECT performance_label, coalesce(order_channel, 'Unknown') AS order_channel,
        count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM sold JOIN labelled_stores USING (store_id) GROUP BY ALL
)
