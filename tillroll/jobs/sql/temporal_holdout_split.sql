SELECT product_id, order_date, quantity, cutoff_day,
    if(if(used_fallback, place <= greatest(1, n * 4 // 5), day_no <= cutoff_day), 'train', 'test') AS split,
    used_fallback
FROM (
    SELECT *, order_date - DATE '1970-01-01' AS day_no, quantile_cont(day_no, 0.8) OVER () AS cutoff_day,
        cutoff_day >= max(day_no) OVER () AS used_fallback, count(*) OVER () AS n,
        row_number() OVER (ORDER BY product_id, order_date) AS place
    FROM product_days
)
