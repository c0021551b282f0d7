SELECT coalesce(order_channel, 'Unknown') AS order_channel, coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS orders,
    revenue / nullif(sum(sum(amount)) OVER (), 0) AS revenue_share
FROM sold GROUP BY 1
