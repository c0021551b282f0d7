WITH timeline AS (
    SELECT customer_id, changed_at, city, state, membership_type, is_deleted IS TRUE AS closed,
        if(closed, [], [city, state, membership_type]) AS entry
    FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
changes AS (
    SELECT * FROM timeline
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
)
SELECT customer_id, (count(*) FILTER (NOT closed) OVER w)::INT AS version_no, city, state, membership_type,
    changed_at AS valid_from, lead(changed_at) OVER w AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW w AS (PARTITION BY customer_id ORDER BY changed_at NULLS FIRST)
QUALIFY NOT closed
