SELECT store_id, order_date, split, revenue,
    coalesce(revenue_lag_1, median(revenue_lag_1) FILTER (split = 'train') OVER ())
        AS revenue_lag_1,
    coalesce(revenue_lag_7, median(revenue_lag_7) FILTER (split = 'train') OVER ())
        AS revenue_lag_7,
    coalesce(revenue_lag_14, median(revenue_lag_14) FILTER (split = 'train') OVER ())
        AS revenue_lag_14,
    coalesce(revenue_rolling_7, median(revenue_rolling_7) FILTER (split = 'train') OVER ())
        AS revenue_rolling_7,
    coalesce(revenue_rolling_14, median(revenue_rolling_14) FILTER (split = 'train') OVER ())
        AS revenue_rolling_14
FROM store_split
