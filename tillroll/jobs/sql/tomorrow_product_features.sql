SELECT * FROM (
    SELECT product_id, (FROM latest) + 1 AS order_date, d.order_date AS last_sale_date,
        quantity, revenue, orders, COLUMNS('_lag_|_rolling_')
    FROM product_lags d QUALIFY d.order_date = max(d.order_date) OVER (PARTITION BY product_id)
) JOIN calendar USING (order_date)
