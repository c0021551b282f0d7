SELECT order_date, category, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM dated JOIN products USING (product_id) WHERE category IS NOT NULL GROUP BY ALL
