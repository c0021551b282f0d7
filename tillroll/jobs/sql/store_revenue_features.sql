SELECT * FROM store_lags JOIN calendar USING (order_date)
