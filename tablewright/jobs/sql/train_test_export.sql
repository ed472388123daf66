WITH cells AS (
    SELECT payment_id, split, is_fraud, feature, if(isfinite(raw), raw, NULL) AS x
    FROM card_payments UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^v\d+$|^amount$')))
    WHERE is_fraud IS NOT NULL AND split IN ('train', 'test')
), filled AS (
    SELECT * REPLACE (coalesce(x, median(if(split = 'train', x, NULL)) OVER (PARTITION BY feature)) AS x) FROM cells
), scaled AS (
    SELECT * REPLACE ((x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS x)
    FROM filled
    WINDOW own AS (PARTITION BY feature, split)
)
SELECT * EXCLUDE (is_fraud), is_fraud
FROM scaled
PIVOT (first(x) FOR feature IN (
    v1, v2, v3, v4, v5, v6, v7, v8, v9, v10, v11, v12, v13, v14, v15, v16, v17, v18, v19, v20,
    v21, v22, v23, v24, v25, v26, v27, v28, amount
))
