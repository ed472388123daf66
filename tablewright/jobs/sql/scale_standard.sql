WITH cells AS (
    SELECT payment_id, split, is_fraud, feature, if(isfinite(raw), raw, NULL) AS x
    FROM card_payments UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^v\d+$|^amount$')))
), learned AS (
    SELECT feature, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells
    WHERE split = 'train'
    GROUP BY feature
), scaled AS (
    SELECT payment_id, split, is_fraud, feature, (x - mean) / deviation AS x
    FROM cells LEFT JOIN learned USING (feature)
)
SELECT * EXCLUDE (is_fraud), is_fraud
FROM scaled
PIVOT (first(x) FOR feature IN (
    v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20,
    v21, v22, v23, v24, v25, v26, v27, v28, amount
))
