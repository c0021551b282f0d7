SELECT network_days.*,
    lag(revenue, 1) OVER w AS revenue_lag_1,
    lag(revenue, 7) OVER w AS revenue_lag_7,
    lag(revenue, 14) OVER w AS revenue_lag_14,
    if(row_number() OVER w > 7, avg(revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
        AS revenue_rolling_7,
    if(row_number() OVER w > 14, avg(revenue) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), NULL)
        AS revenue_rolling_14,
    calendar.* EXCLUDE (order_date)
FROM network_days JOIN calendar USING (order_date) WINDOW w AS (ORDER BY order_date)
