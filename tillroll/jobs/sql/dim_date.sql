SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_id, calendar_date, day(calendar_date)::INT AS day,
    month(calendar_date)::INT AS month, quarter(calendar_date)::INT AS quarter,
    year(calendar_date)::INT AS year, isodow(calendar_date)::INT - 1 AS day_of_week
FROM (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM store_orders
)
