SELECT customer_id, orders AS purchase_frequency, spent AS spending, spent / orders AS avg_order_value,
    units AS total_quantity, last_order_date
FROM purchases
