SELECT state, city, count(DISTINCT store_id) AS stores, count(DISTINCT order_id) AS orders,
    coalesce(sum(amount), 0)::DOUBLE AS revenue,
    coalesce(sum(sum(amount)) OVER (PARTITION BY state), 0)::DOUBLE AS state_revenue,
    revenue / nullif(state_revenue, 0) AS share_of_state
FROM sold JOIN stores USING (store_id) WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city
