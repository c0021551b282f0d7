WITH tested AS (
    SELECT *, (SELECT avg(revenue) FROM store_split WHERE split = 'train') AS mean
    FROM store_split WHERE split = 'test'
),
errors AS (
    SELECT 'training_mean' AS baseline, revenue, revenue - mean AS miss FROM tested
    UNION ALL SELECT 'previous_day', revenue, revenue - coalesce(revenue_lag_1, mean) FROM tested
)
SELECT baseline, count(miss) AS test_rows, avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse,
    if(min(revenue) = max(revenue), (rmse = 0)::DOUBLE, 1 - avg(miss * miss) / var_pop(revenue)) AS r2
FROM (VALUES ('training_mean'), ('previous_day')) baselines(baseline) LEFT JOIN errors USING (baseline)
GROUP BY baseline
