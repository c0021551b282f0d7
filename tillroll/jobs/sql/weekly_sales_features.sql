SELECT *,
    lag(revenue, 1) OVER w AS revenue_lag_1,
    lag(revenue, 2) OVER w AS revenue_lag_2,
    lag(revenue, 4) OVER w AS revenue_lag_4,
    if(row_number() OVER w > 4, avg(revenue) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING), NULL)
        AS revenue_rolling_4,
    if(row_number() OVER w > 8, avg(revenue) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING), NULL)
        AS revenue_rolling_8,
    month(week_ending)::INT AS month, quarter(week_ending)::INT AS quarter, year(week_ending)::INT AS year
FROM network_weeks WINDOW w AS (ORDER BY week_ending)
