WITH typed AS (
    SELECT line_id, f,
        if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS customer_id,
        f[2] AS first_name,
        f[3] AS last_name,
        f[4] AS email,
        f[5] AS city,
        f[6] AS state,
        if(regexp_full_match(f[7], '\d{4}-\d\d-\d\d') AND f[7] >= '0001', try_cast(f[7] AS DATE), NULL) AS signup_date,
        if(cells[8] = 'None', 'None', f[8]) AS membership_type
    FROM uploaded WHERE source_table = 'customers'
),
judged AS (
    SELECT line_id, CASE
        WHEN len(f) <> 8 THEN 'malformed'
        WHEN customer_id IS NULL
            OR (f[7] IS NOT NULL AND signup_date IS NULL) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM typed
)
SELECT judged.*, typed.* EXCLUDE (line_id, f)
FROM judged LEFT JOIN typed ON typed.line_id = if(status = 'ok', judged.line_id, NULL)
