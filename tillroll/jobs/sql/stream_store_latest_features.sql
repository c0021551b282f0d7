SELECT store_id, max(order_date) AS last_sale_date,
    max(revenue) FILTER (age = 1) AS revenue_lag_1,
    max(revenue) FILTER (age = 7) AS revenue_lag_7,
    max(revenue) FILTER (age = 14) AS revenue_lag_14,
    if(count(*) >= 7, avg(revenue) FILTER (age <= 7), NULL) AS revenue_rolling_7,
    if(count(*) >= 14, avg(revenue) FILTER (age <= 14), NULL) AS revenue_rolling_14
FROM (SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY order_date DESC) AS age FROM store_days)
GROUP BY store_id
