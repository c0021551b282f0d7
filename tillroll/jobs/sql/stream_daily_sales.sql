SELECT order_date, revenue, quantity, orders FROM network_days
