SELECT store_id, date_trunc('month', order_date)::DATE AS order_month, store_name,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    count(DISTINCT order_id) AS orders
FROM dated JOIN stores USING (store_id) GROUP BY ALL
