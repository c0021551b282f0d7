SELECT * FROM product_days
