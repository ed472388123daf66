WITH cells AS (
    SELECT feature, if(isfinite(raw), raw, NULL) AS x
    FROM card_payments UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^v\d+$|^amount$')))
)
SELECT feature,
       count(x) AS n,
       CASE WHEN n < 3 THEN NULL WHEN min(x) = max(x) THEN 0 ELSE skewness(x) END AS skewness,
       CASE WHEN min(x) < max(x) THEN kurtosis_pop(x) + 3 END AS kurtosis
FROM cells
GROUP BY feature
