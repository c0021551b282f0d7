SELECT customer_id,
    if(list_contains(words, first_name), NULL, first_name) AS first_name,
    if(list_contains(words, last_name), NULL, last_name) AS last_name,
    if(list_contains(words, email), NULL, email) AS email,
    if(list_contains(words, city), NULL, city) AS city,
    if(list_contains(words, state), NULL, state) AS state,
    if(list_contains(words, membership_type), NULL, membership_type) AS membership_type,
    len(list_filter(
        [c.first_name, c.last_name, c.email, c.city, c.state, c.membership_type],
        lambda text: list_contains(words, text)
    ))::INT AS cleared
FROM customers c, null_words
