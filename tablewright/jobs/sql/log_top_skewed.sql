WITH cells AS (
    SELECT event_id, feature, if(isfinite(raw) AND raw <> -999, raw, NULL) AS x
    FROM particle_events UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^der_|^pri_')))
), skewed AS (
    SELECT feature, (row_number() OVER (ORDER BY abs(skewness) DESC, feature))::INTEGER AS place, skewness
    FROM (SELECT feature, if(min(x) = max(x), 0, skewness(x)) AS skewness FROM cells GROUP BY 1 HAVING count(x) >= 3)
    QUALIFY place <= 3
)
SELECT event_id, skewed.*, CASE WHEN x > -1 THEN ln(1 + x) END AS log_value
FROM cells JOIN skewed USING (feature)
