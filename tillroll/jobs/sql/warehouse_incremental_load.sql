SELECT date_trunc('quarter', greatest(recorded_at, order_recorded_at))::DATE AS batch_start,
    date_trunc('month', order_date)::DATE AS order_month, count(*) AS lines,
    coalesce(sum(amount), 0)::DOUBLE AS revenue
FROM dated GROUP BY ALL
