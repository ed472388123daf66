WITH cells AS (
    FROM wine_samples UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (sample_id, split, maker_grade, quality))))
    WHERE isfinite(x)
), quartiles AS (
    SELECT feature,
           quantile_cont(x, 0.25) FILTER (split = 'train') AS q1,
           quantile_cont(x, 0.75) FILTER (split = 'train') AS q3
    FROM cells
    GROUP BY feature
    HAVING count(DISTINCT x) >= 10
)
SELECT * EXCLUDE (maker_grade)
FROM wine_samples
WHERE sample_id NOT IN (
    SELECT sample_id
    FROM cells JOIN quartiles USING (feature)
    WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)
)
