SELECT category, order_date + ahead::INT AS window_end, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM (
    SELECT category, order_date, quantity, amount, unnest(range(30)) AS ahead
    FROM dated JOIN products USING (product_id) WHERE category IS NOT NULL
)
GROUP BY ALL
