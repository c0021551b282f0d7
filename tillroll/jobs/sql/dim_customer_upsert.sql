SELECT customer_id, name, city, state, membership_type, signup_date, update_id AS last_update_id
FROM current_customers
