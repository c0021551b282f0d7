SELECT * FROM store_days
