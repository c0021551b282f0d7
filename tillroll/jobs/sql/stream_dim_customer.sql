SELECT customer_id, name, city, state, membership_type, signup_date, changed_at FROM current_customers
