SELECT customer_id,
    row_number() OVER (PARTITION BY customer_id ORDER BY quantity DESC, product_id)::INT AS rank_no,
    product_id, quantity, orders
FROM (
    SELECT customer_id, product_id, sum(quantity)::BIGINT AS quantity, count(DISTINCT order_id) AS orders
    FROM sold SEMI JOIN customers USING (customer_id) SEMI JOIN products USING (product_id) GROUP BY ALL
)
WHERE quantity > 0 QUALIFY rank_no <= 3
