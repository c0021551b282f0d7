WITH parsed_customers AS ($ingest_customers_csv),
parsed_orders AS ($ingest_orders_csv),
parsed_lines AS ($ingest_order_items_csv),
new_customers AS (
    FROM parsed_customers ANTI JOIN customers USING (customer_id)
    WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY customer_id)
),
new_orders AS (
    FROM parsed_orders ANTI JOIN store_orders USING (order_id)
    WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id)
),
new_lines AS (
    FROM parsed_lines ANTI JOIN order_items USING (order_item_id)
    WHERE status = 'ok' QUALIFY line_id = min(line_id) OVER (PARTITION BY order_item_id)
),
records AS (
    SELECT line_id, status, line_id IN (SELECT line_id FROM new_customers) AS is_loaded FROM parsed_customers
    UNION ALL SELECT line_id, status, line_id IN (SELECT line_id FROM new_orders) FROM parsed_orders
    UNION ALL SELECT line_id, status, line_id IN (SELECT line_id FROM new_lines) FROM parsed_lines
),
stored AS (
    SELECT l.line_id, quantity * l.unit_price::DECIMAL(28, 2) AS amount, c.customer_id,
        s.store_id IS NULL OR p.product_id IS NULL OR order_date IS NULL AS is_unlinked
    FROM new_lines l
    LEFT JOIN (FROM unique_orders UNION ALL BY NAME FROM new_orders) o ON o.order_id = l.order_id
    LEFT JOIN (FROM customers UNION ALL BY NAME FROM new_customers) c ON c.customer_id = o.customer_id
    LEFT JOIN stores s ON s.store_id = o.store_id
    LEFT JOIN products p ON p.product_id = l.product_id
)
SELECT file_name, source_table, count(*) FILTER (is_loaded) AS loaded,
    count(*) FILTER (status = 'ok' AND NOT is_loaded) AS duplicates, count(*) FILTER (status <> 'ok') AS rejected,
    coalesce(sum(amount), 0)::DOUBLE AS revenue, count(*) FILTER (is_unlinked) AS unlinked_lines,
    count(customer_id) AS customer_lines
FROM csv_lines LEFT JOIN records USING (line_id) LEFT JOIN stored USING (line_id)
WHERE source_table IN ('customers', 'orders', 'order_items') GROUP BY ALL
