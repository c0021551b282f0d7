SELECT customer_id,
    if(first_name IS NULL AND last_name IS NULL, NULL, concat_ws(' ', first_name, last_name)) AS name,
    city, state, membership_type, signup_date
FROM customers
