WITH delivered AS (
    SELECT 'stores' AS table_name, count(*) AS copies FROM stores GROUP BY store_id
    UNION ALL SELECT 'products' AS table_name, count(*) AS copies FROM products GROUP BY product_id
    UNION ALL SELECT 'customers' AS table_name, count(*) AS copies FROM customers GROUP BY customer_id
    UNION ALL SELECT 'store_orders' AS table_name, count(*) AS copies FROM store_orders GROUP BY order_id
    UNION ALL SELECT 'order_items' AS table_name, count(*) AS copies FROM order_items GROUP BY order_item_id
)
SELECT table_name, coalesce(sum(copies), 0)::BIGINT AS row_count, count(copies) AS distinct_keys,
    count(*) FILTER (copies > 1) AS repeated_keys, row_count - distinct_keys AS surplus_rows,
    surplus_rows = 0 AS passed
FROM (VALUES ('stores'), ('products'), ('customers'), ('store_orders'), ('order_items')) checked(table_name)
LEFT JOIN delivered USING (table_name)
GROUP BY table_name
