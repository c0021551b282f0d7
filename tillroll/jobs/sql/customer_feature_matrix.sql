SELECT customer_id,
    coalesce((purchase_frequency - avg(purchase_frequency) OVER ())
        / nullif(stddev_pop(purchase_frequency) OVER (), 0), 0) AS frequency_z,
    coalesce((spending - avg(spending) OVER ())
        / nullif(stddev_pop(spending) OVER (), 0), 0) AS spending_z,
    coalesce((avg_order_value - avg(avg_order_value) OVER ())
        / nullif(stddev_pop(avg_order_value) OVER (), 0), 0) AS avg_order_value_z,
    coalesce((total_quantity - avg(total_quantity) OVER ())
        / nullif(stddev_pop(total_quantity) OVER (), 0), 0) AS total_quantity_z,
    coalesce((recency_days - avg(recency_days) OVER ())
        / nullif(stddev_pop(recency_days) OVER (), 0), 0) AS recency_z,
    coalesce((account_age_days - avg(account_age_days) OVER ())
        / nullif(stddev_pop(account_age_days) OVER (), 0), 0) AS account_age_z,
    if(membership_type IS NULL, NULL, dense_rank() OVER (ORDER BY membership_type) - 1)::INT AS membership_slot,
    if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city) - 1)::INT AS city_slot,
    if(state IS NULL, NULL, dense_rank() OVER (ORDER BY state) - 1)::INT AS state_slot
FROM (
    SELECT * REPLACE (
        coalesce(membership_type, (
            SELECT membership_type FROM customers GROUP BY 1 ORDER BY count(membership_type) DESC, 1 LIMIT 1
        )) AS membership_type,
        coalesce(city, (
            SELECT city FROM customers GROUP BY 1 ORDER BY count(city) DESC, 1 LIMIT 1
        )) AS city,
        coalesce(state, (
            SELECT state FROM customers GROUP BY 1 ORDER BY count(state) DESC, 1 LIMIT 1
        )) AS state
    )
    FROM profiles
)
