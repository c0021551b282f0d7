SELECT *, orphan_rows = 0 AS passed
FROM (
    SELECT 'store_orders' AS table_name, 'customer_id' AS column_name, count(*) AS row_count,
        count(*) - count(customer_id) AS null_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT customer_id, if(customer_id IN (SELECT customer_id FROM customers), NULL, customer_id) AS orphan
        FROM store_orders
    )
    UNION ALL
    SELECT 'store_orders' AS table_name, 'store_id' AS column_name, count(*) AS row_count,
        count(*) - count(store_id) AS null_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT store_id, if(store_id IN (SELECT store_id FROM stores), NULL, store_id) AS orphan
        FROM store_orders
    )
    UNION ALL
    SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS row_count,
        count(*) - count(order_id) AS null_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT order_id, if(order_id IN (SELECT order_id FROM store_orders), NULL, order_id) AS orphan
        FROM order_items
    )
    UNION ALL
    SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS row_count,
        count(*) - count(product_id) AS null_rows, count(orphan) AS orphan_rows,
        count(DISTINCT orphan) AS orphan_keys
    FROM (
        SELECT product_id, if(product_id IN (SELECT product_id FROM products), NULL, product_id) AS orphan
        FROM order_items
    )
)
