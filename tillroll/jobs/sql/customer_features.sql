SELECT customer_id, purchase_frequency, spending, avg_order_value, total_quantity, last_order_date,
    recency_days, account_age_days
FROM profiles
