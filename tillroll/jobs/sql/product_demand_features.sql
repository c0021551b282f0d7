SELECT * FROM product_lags JOIN calendar USING (order_date)
