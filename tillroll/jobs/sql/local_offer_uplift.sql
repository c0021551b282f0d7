WITH lines AS (
    SELECT store_id, order_date, category, coalesce(amount, 0) AS amount,
        (order_date - latest.sale + 28)::INT AS offer_day,
        CASE WHEN offer_day >= 1 THEN 'offer' WHEN offer_day > -84 THEN 'baseline' ELSE 'ranking' END AS phase
    FROM dated LEFT JOIN products USING (product_id), latest
),
promoted AS (
    SELECT category FROM lines WHERE phase = 'baseline' AND category IS NOT NULL
    GROUP BY category ORDER BY sum(amount) DESC, category LIMIT 1
),
trial AS (
    SELECT store_id,
        cents <= quantile_cont(cents, 0.25) OVER () AND cents < quantile_cont(cents, 0.75) OVER () AS tested
    FROM (
        SELECT store_id, (sum(amount) FILTER (phase = 'ranking') * 100)::BIGINT AS cents
        FROM lines SEMI JOIN described_stores USING (store_id)
        GROUP BY store_id HAVING count(DISTINCT phase) = 3
    )
),
days AS (
    SELECT order_date, offer_day, phase,
        count(DISTINCT store_id) FILTER (tested) AS test_stores,
        count(DISTINCT store_id) FILTER (NOT tested) AS control_stores,
        sum(if(tested, amount, 0))::DOUBLE AS test, sum(if(tested, 0, amount))::DOUBLE AS control,
        sum(if(tested AND category = (FROM promoted), amount, 0))::DOUBLE AS promoted_test,
        sum(if(NOT tested AND category = (FROM promoted), amount, 0))::DOUBLE AS promoted_control
    FROM lines JOIN trial USING (store_id) GROUP BY order_date, offer_day, phase
),
usual AS (
    SELECT sum(test) / nullif(sum(control), 0) AS ratio,
        sum(promoted_test) / nullif(sum(promoted_control), 0) AS promoted_ratio
    FROM days WHERE phase = 'baseline'
)
SELECT order_date, offer_day, test_stores, control_stores,
    test AS revenue, control * ratio AS expected_revenue, revenue - expected_revenue AS uplift,
    if(expected_revenue > 0, 100 * uplift / expected_revenue, NULL) AS uplift_pct,
    (FROM promoted) AS offer_category, promoted_test AS category_revenue,
    promoted_control * promoted_ratio AS category_expected_revenue,
    category_revenue - category_expected_revenue AS category_uplift,
    if(category_expected_revenue > 0, 100 * category_uplift / category_expected_revenue, NULL)
        AS category_uplift_pct
FROM days, usual WHERE phase = 'offer'
