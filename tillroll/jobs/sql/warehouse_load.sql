SELECT 'fact_sales' AS table_name, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue
FROM unique_lines
UNION ALL SELECT 'dim_customer', count(*), NULL, NULL FROM customers
UNION ALL SELECT 'dim_store', count(*), NULL, NULL FROM stores
UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM products
UNION ALL SELECT 'dim_date', coalesce(max(order_date) - min(order_date) + 1, 0), NULL, NULL FROM store_orders
