WITH changes AS (
    SELECT * FROM customer_updates
    QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY update_id DESC) = 1
),
held AS (
    SELECT o.order_id, coalesce(
        CASE WHEN u.update_id IS NULL THEN c.membership_type WHEN NOT u.is_deleted THEN u.membership_type END,
        'Unknown'
    ) AS membership_type
    FROM unique_orders o
    LEFT JOIN customers c ON c.customer_id = o.customer_id
    ASOF LEFT JOIN changes u ON u.customer_id = o.customer_id AND u.changed_at < o.order_date::TIMESTAMP
)
SELECT date_trunc('month', order_date)::DATE AS order_month, membership_type,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
FROM dated JOIN held USING (order_id) GROUP BY ALL
