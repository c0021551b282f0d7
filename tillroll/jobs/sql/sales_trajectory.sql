SELECT (row_number() OVER (ORDER BY order_date))::INT AS point_no, *
FROM (SELECT * FROM network_days ORDER BY order_date DESC LIMIT 28)
