SELECT table_name, column_name, row_count, row_count - filled AS null_count, row_count = filled AS passed
FROM (
    FROM (SELECT 'stores' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM stores)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'products' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM products)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'customers' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM customers)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'store_orders' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM store_orders)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
    UNION ALL
    FROM (SELECT 'order_items' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM order_items)
    UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
)
