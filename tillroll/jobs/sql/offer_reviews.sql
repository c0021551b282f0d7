WITH sales AS (
    SELECT offer_id, order_date, order_date >= first_day AS in_offer, coalesce(amount, 0) AS amount,
        (offer_id, store_id) IN (SELECT (offer_id, store_id) FROM offer_stores WHERE store_id IS NOT NULL) AS tested
    FROM dated SEMI JOIN stores USING (store_id) LEFT JOIN products p USING (product_id)
    JOIN offers o ON order_date BETWEEN first_day - 84 AND coalesce(last_day, order_date)
        AND (o.category IS NULL OR lower(trim(o.category, ' ')) = lower(trim(p.category, ' ')))
),
totals AS (
    SELECT offer_id, count(DISTINCT order_date) FILTER (in_offer) AS days,
        sum(if(tested AND in_offer, amount, 0))::DOUBLE AS test,
        sum(if(NOT tested AND in_offer, amount, 0))::DOUBLE AS control,
        sum(if(tested AND NOT in_offer, amount, 0)) / nullif(sum(if(tested OR in_offer, 0, amount)), 0) AS ratio
    FROM sales GROUP BY offer_id HAVING days > 0
),
reach AS (SELECT offer_id, count(DISTINCT store_id) AS stores FROM offer_stores SEMI JOIN stores USING (store_id) GROUP BY ALL)
SELECT offer_id, offer_name, category, coalesce(reach.stores, 0) AS stores, coalesce(days, 0) AS selling_days,
    test AS revenue, control * ratio AS expected_revenue, revenue - expected_revenue AS uplift,
    if(expected_revenue > 0, 100 * uplift / expected_revenue, NULL) AS uplift_pct
FROM offers LEFT JOIN totals USING (offer_id) LEFT JOIN reach USING (offer_id)
