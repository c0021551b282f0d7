WITH cells AS (
    SELECT 'stores' AS table_name, 'city' AS column_name, city AS raw_value FROM stores
    UNION ALL SELECT 'stores', 'state', state FROM stores
    UNION ALL SELECT 'stores', 'store_type', store_type FROM stores
    UNION ALL SELECT 'products', 'category', category FROM products
    UNION ALL SELECT 'customers', 'city', city FROM customers
    UNION ALL SELECT 'customers', 'state', state FROM customers
    UNION ALL SELECT 'customers', 'membership_type', membership_type FROM customers
    UNION ALL SELECT 'store_orders', 'order_channel', order_channel FROM unique_orders
),
forms AS (
    SELECT cells.*, trim(raw_value, ' ') AS trimmed,
        if(list_contains(words, trimmed) AND (column_name, trimmed) <> ('membership_type', 'None'), NULL, trimmed) AS form
    FROM cells, null_words WHERE raw_value IS NOT NULL
),
winners AS (
    SELECT column_name, form AS clean_value FROM forms WHERE form IS NOT NULL GROUP BY column_name, form
    QUALIFY row_number() OVER (PARTITION BY column_name, lower(form) ORDER BY count(*) DESC, form) = 1
)
SELECT table_name, forms.column_name, raw_value, clean_value, count(*) AS row_count
FROM forms LEFT JOIN winners ON winners.column_name = forms.column_name AND lower(clean_value) = lower(form)
GROUP BY ALL
