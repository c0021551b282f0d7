SELECT customer_id, email, membership_type, last_order_date, recency_days, spending
FROM profiles WHERE recency_days >= 90
