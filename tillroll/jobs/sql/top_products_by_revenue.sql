SELECT row_number() OVER (ORDER BY revenue DESC, product_id)::INT AS rank_no, *
FROM (
    SELECT product_id, product_name, category, coalesce(sum(amount), 0)::DOUBLE AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS quantity
    FROM unique_lines JOIN products USING (product_id) GROUP BY ALL
)
QUALIFY rank_no <= 10
