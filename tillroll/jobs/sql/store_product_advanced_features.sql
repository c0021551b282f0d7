SELECT store_id, product_id, (FROM latest) + 1 AS order_date, max(day) AS last_sale_date,
    max(quantity) FILTER (age = 1) AS quantity_lag_1,
    max(quantity) FILTER (age = 7) AS quantity_lag_7,
    max(quantity) FILTER (age = 14) AS quantity_lag_14,
    if(count(*) >= 7, avg(quantity) FILTER (age <= 7), NULL) AS quantity_rolling_7,
    if(count(*) >= 14, avg(quantity) FILTER (age <= 14), NULL) AS quantity_rolling_14
FROM (
    SELECT store_id, product_id, order_date AS day, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        row_number() OVER (PARTITION BY store_id, product_id ORDER BY order_date DESC) AS age
    FROM dated SEMI JOIN stores USING (store_id) SEMI JOIN products USING (product_id)
    GROUP BY store_id, product_id, order_date
)
GROUP BY store_id, product_id
