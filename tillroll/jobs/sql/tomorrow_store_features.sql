SELECT * FROM (
    SELECT store_id, (FROM latest) + 1 AS order_date, d.order_date AS last_sale_date,
        revenue, quantity, orders, COLUMNS('_lag_|_rolling_')
    FROM store_lags d QUALIFY d.order_date = max(d.order_date) OVER (PARTITION BY store_id)
) JOIN calendar USING (order_date)
