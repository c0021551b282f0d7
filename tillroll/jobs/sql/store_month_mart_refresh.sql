SELECT store_id, date_trunc('month', order_date)::DATE AS order_month,
    coalesce(sum(amount) FILTER (NOT corrected), 0)::DOUBLE AS revenue_before,
    coalesce(sum(amount) FILTER (corrected), 0)::DOUBLE AS revenue_after
FROM (
    SELECT order_item_id, order_id, amount, false AS corrected FROM unique_lines
    UNION ALL SELECT order_item_id, order_id, amount, true FROM corrected_lines
)
JOIN unique_orders USING (order_id) SEMI JOIN stores USING (store_id)
WHERE order_date IS NOT NULL
GROUP BY 1, 2 HAVING bool_or(order_item_id IN (SELECT order_item_id FROM order_item_updates))
