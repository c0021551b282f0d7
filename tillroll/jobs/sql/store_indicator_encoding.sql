WITH training AS (SELECT * FROM store_split WHERE split = 'train'),
levels AS (
    SELECT *, (row_number() OVER (ORDER BY feature, id, text))::INT - 1 AS slot,
        row_number() OVER (PARTITION BY feature ORDER BY uses DESC, text) = 1 AS commonest
    FROM (
        SELECT 0 AS feature, store_id AS id, NULL AS text, count(*) AS uses FROM training GROUP BY store_id
        UNION ALL SELECT 1, NULL, city, count(*) FROM training GROUP BY city
        UNION ALL SELECT 2, NULL, state, count(*) FROM training GROUP BY state
        UNION ALL SELECT 3, NULL, store_type, count(*) FROM training GROUP BY store_type
    )
)
SELECT store_id,
    (SELECT slot FROM levels WHERE id = store_id) AS store_id_slot,
    (SELECT slot FROM levels WHERE feature = 1 AND coalesce(text = city, commonest)) AS city_slot,
    (SELECT slot FROM levels WHERE feature = 2 AND coalesce(text = state, commonest)) AS state_slot,
    (SELECT slot FROM levels WHERE feature = 3 AND coalesce(text = store_type, commonest)) AS store_type_slot,
    (SELECT count(*)::INT FROM levels) AS width
FROM stores
