-- Views that the other statements of this folder build on. Money is decimal here, so sums are exact.
WITH
null_words AS (
    SELECT [
        '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
        '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
    ] AS words
),
unique_orders AS (SELECT DISTINCT * FROM store_orders),
unique_lines AS (SELECT DISTINCT *, quantity * unit_price::DECIMAL(28, 2) AS amount FROM order_items),
sold AS (
    SELECT l.*, o.customer_id, o.store_id, o.order_date, o.order_channel, o.recorded_at AS order_recorded_at
    FROM unique_lines l JOIN unique_orders o USING (order_id)
),
dated AS (SELECT * FROM sold WHERE order_date IS NOT NULL),
latest AS (SELECT max(order_date) AS sale FROM dated),
calendar AS (
    SELECT order_date, isodow(order_date)::INT - 1 AS day_of_week, day(order_date)::INT AS day_of_month,
        month(order_date)::INT AS month, quarter(order_date)::INT AS quarter, year(order_date)::INT AS year,
        (isodow(order_date) > 5)::INT AS is_weekend
    FROM (SELECT order_date FROM store_orders UNION SELECT order_date + 1 FROM store_orders)
),
described_stores AS (
    SELECT store_id, store_name, city, state, store_type FROM stores
    WHERE store_name IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND store_type IS NOT NULL
),
network_days AS (
    SELECT order_date, coalesce(sum(amount), 0)::DOUBLE AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS orders
    FROM dated GROUP BY ALL
),
dated_by_week AS (SELECT *, order_date + ((8 - isodow(order_date)) % 7)::INT AS week_ending FROM dated),
network_weeks AS (
    SELECT week_ending, coalesce(sum(amount), 0)::DOUBLE AS revenue,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS orders
    FROM (
        SELECT unnest(generate_series(min(week_ending), max(week_ending), INTERVAL 7 DAY))::DATE AS week_ending
        FROM dated_by_week
    ) LEFT JOIN dated_by_week USING (week_ending)
    GROUP BY ALL
),
store_days AS (
    SELECT order_date, store_id, store_name, city, state, store_type,
        coalesce(sum(amount), 0)::DOUBLE AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        count(DISTINCT order_id) AS orders
    FROM dated JOIN described_stores USING (store_id) GROUP BY ALL
),
product_days AS (
    SELECT order_date, product_id, product_name, category, coalesce(sum(quantity), 0)::BIGINT AS quantity,
        coalesce(sum(amount), 0)::DOUBLE AS revenue, count(DISTINCT order_id) AS orders
    FROM dated JOIN products USING (product_id)
    WHERE product_name IS NOT NULL AND category IS NOT NULL GROUP BY ALL
),
store_lags AS (
    SELECT *, lag(revenue, 1) OVER w AS revenue_lag_1, lag(revenue, 7) OVER w AS revenue_lag_7,
        lag(revenue, 14) OVER w AS revenue_lag_14,
        if(row_number() OVER w > 7, avg(revenue) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
            AS revenue_rolling_7,
        if(row_number() OVER w > 14, avg(revenue) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), NULL)
            AS revenue_rolling_14
    FROM store_days WINDOW w AS (PARTITION BY store_id ORDER BY order_date)
),
product_lags AS (
    SELECT *, lag(quantity, 1) OVER w AS quantity_lag_1, lag(quantity, 7) OVER w AS quantity_lag_7,
        lag(quantity, 14) OVER w AS quantity_lag_14,
        if(row_number() OVER w > 7, avg(quantity) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), NULL)
            AS quantity_rolling_7,
        if(row_number() OVER w > 14, avg(quantity) OVER (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING), NULL)
            AS quantity_rolling_14
    FROM product_days WINDOW w AS (PARTITION BY product_id ORDER BY order_date)
),
store_split AS (
    SELECT *, if(
        if(cutoff >= last_day, place <= greatest(1, n * 4 // 5), day_no <= cutoff), 'train', 'test'
    ) AS split
    FROM (
        SELECT *, order_date - DATE '1970-01-01' AS day_no,
            quantile_cont(day_no, 0.8) OVER () AS cutoff, max(day_no) OVER () AS last_day,
            count(*) OVER () AS n, row_number() OVER (ORDER BY store_id, order_date) AS place
        FROM store_lags
    )
),
store_totals AS (
    SELECT store_id, store_name, city, state, store_type, (coalesce(sum(amount), 0) * 100)::BIGINT AS cents,
        coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_id) AS orders,
        count(DISTINCT customer_id) AS customers
    FROM sold JOIN described_stores USING (store_id) GROUP BY ALL
),
labelled_stores AS (
    SELECT *, CASE
        WHEN cents >= quantile_cont(cents, 0.75) OVER () THEN 'Best-performing'
        WHEN cents <= quantile_cont(cents, 0.25) OVER () THEN 'Low-performing'
        ELSE 'Middle-performing' END AS performance_label
    FROM store_totals
),
category_periods AS (
    SELECT category,
        coalesce(sum(quantity) FILTER (age < 30), 0)::BIGINT AS last_units,
        coalesce(sum(quantity) FILTER (age >= 30), 0)::BIGINT AS prev_units,
        coalesce(sum(amount) FILTER (age < 30), 0) AS last_amount,
        coalesce(sum(amount) FILTER (age >= 30), 0) AS prev_amount,
        if(prev_units > 0, 100 * (last_units - prev_units) / prev_units, NULL) AS quantity_growth_pct
    FROM (SELECT *, (FROM latest) - order_date AS age FROM dated) JOIN products USING (product_id)
    WHERE age < 60 AND category IS NOT NULL GROUP BY category
),
purchases AS (
    SELECT customer_id, count(DISTINCT order_id) AS orders, coalesce(sum(amount), 0)::DOUBLE AS spent,
        coalesce(sum(quantity), 0)::BIGINT AS units, max(order_date) AS last_order_date
    FROM dated WHERE customer_id IS NOT NULL GROUP BY ALL
),
profiles AS (
    SELECT c.*, coalesce(orders, 0) AS purchase_frequency, coalesce(spent, 0) AS spending,
        coalesce(spent / orders, 0) AS avg_order_value, coalesce(units, 0) AS total_quantity, last_order_date,
        coalesce((FROM latest) - last_order_date, 999)::INT AS recency_days,
        greatest(coalesce((FROM latest) - signup_date, 0), 0)::INT AS account_age_days
    FROM customers c LEFT JOIN purchases USING (customer_id)
),
current_customers AS (
    SELECT *, if(first_name IS NULL AND last_name IS NULL, NULL, concat_ws(' ', first_name, last_name)) AS name
    FROM (FROM customers UNION ALL BY NAME FROM customer_updates)
    QUALIFY is_deleted IS NOT TRUE
        AND row_number() OVER (PARTITION BY customer_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
corrected_lines AS (
    SELECT *, quantity * unit_price::DECIMAL(28, 2) AS amount
    FROM (FROM order_items UNION ALL BY NAME FROM order_item_updates)
    QUALIFY is_deleted IS NOT TRUE
        AND row_number() OVER (PARTITION BY order_item_id ORDER BY changed_at DESC NULLS LAST, update_id DESC) = 1
),
uploaded_cells AS (
    SELECT line_id, source_table, list_transform(
        if(regexp_full_match(',' || raw_line, '(,("([^"]|"")*"|[^",]*))+'),
            regexp_extract_all(',' || raw_line, ',("([^"]|"")*"|[^",]*)', 1), []),
        lambda cell: if(starts_with(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
    ) AS cells
    FROM csv_lines WHERE line_no <> 1 AND raw_line <> ''
),
uploaded AS (
    SELECT uploaded_cells.*, list_transform(cells, lambda cell: if(list_contains(words, cell), NULL, cell)) AS f
    FROM uploaded_cells, null_words
)
