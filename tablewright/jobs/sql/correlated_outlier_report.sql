WITH cells AS (
    SELECT feature, x, y
    FROM compressor_readings
    UNPIVOT (x FOR feature IN (COLUMNS(* EXCLUDE (reading_id, unit_id, read_at, received_at, y))))
    WHERE isfinite(x)
), measured AS (
    SELECT feature, corr(x, y) AS r, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3
    FROM cells
    GROUP BY feature
), strongest AS (
    SELECT feature,
           (row_number() OVER (ORDER BY abs(r) DESC, feature))::INTEGER AS place,
           r, q1, q3,
           q1 - 1.5 * (q3 - q1) AS lower_bound,
           q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM measured
    WHERE isfinite(r)
    QUALIFY place <= 5
)
SELECT strongest.*, count(*) FILTER (x < lower_bound) AS n_below, count(*) FILTER (x > upper_bound) AS n_above
FROM strongest JOIN cells USING (feature)
GROUP BY ALL
