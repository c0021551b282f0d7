WITH typed AS (
    SELECT line_id, f,
        if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(f[2], '-?\d+'), try_cast(f[2] AS BIGINT), NULL) AS customer_id,
        if(regexp_full_match(f[3], '-?\d+'), try_cast(f[3] AS BIGINT), NULL) AS store_id,
        if(regexp_full_match(f[4], '\d{4}-\d\d-\d\d') AND f[4] >= '0001', try_cast(f[4] AS DATE), NULL) AS order_date,
        f[5] AS order_channel
    FROM uploaded WHERE source_table = 'orders'
),
judged AS (
    SELECT line_id, CASE
        WHEN len(f) <> 5 THEN 'malformed'
        WHEN order_id IS NULL
            OR (f[2] IS NOT NULL AND customer_id IS NULL)
            OR (f[3] IS NOT NULL AND store_id IS NULL)
            OR (f[4] IS NOT NULL AND order_date IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, f)
FROM judged LEFT JOIN typed ON typed.line_id = if(status = 'ok', judged.line_id, NULL)
