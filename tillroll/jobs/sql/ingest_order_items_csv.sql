WITH typed AS (
    SELECT line_id, f,
        if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS order_item_id,
        if(regexp_full_match(f[2], '-?\d+'), try_cast(f[2] AS BIGINT), NULL) AS order_id,
        if(regexp_full_match(f[3], '-?\d+'), try_cast(f[3] AS BIGINT), NULL) AS product_id,
        if(regexp_full_match(f[4], '-?\d+'), try_cast(f[4] AS INT), NULL) AS quantity,
        if(regexp_full_match(f[5], '-?\d+(\.\d+)?') AND isfinite(try_cast(f[5] AS DOUBLE)), f[5]::DOUBLE, NULL) AS unit_price,
        if(regexp_full_match(f[6], '-?\d+(\.\d+)?') AND isfinite(try_cast(f[6] AS DOUBLE)), f[6]::DOUBLE, NULL) AS line_total
    FROM uploaded WHERE source_table = 'order_items'
),
judged AS (
    SELECT line_id, CASE
        WHEN len(f) <> 6 THEN 'malformed'
        WHEN order_item_id IS NULL
            OR (f[2] IS NOT NULL AND order_id IS NULL)
            OR (f[3] IS NOT NULL AND product_id IS NULL)
            OR (f[4] IS NOT NULL AND quantity IS NULL)
            OR (f[5] IS NOT NULL AND unit_price IS NULL)
            OR (f[6] IS NOT NULL AND line_total IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, f)
FROM judged LEFT JOIN typed ON typed.line_id = if(status = 'ok', judged.line_id, NULL)
