WITH cells AS (
    SELECT row_no, reading_id, y, name, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (unit_id, read_at, received_at) FROM compressor_readings)
    UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE (row_no, reading_id, y))))
), pruned AS (
    SELECT * REPLACE (if(count(x) OVER own * 10 > count(*) OVER own * 7, x, NULL) AS x)
    FROM cells
    WINDOW own AS (PARTITION BY name)
    QUALIFY y IS NOT NULL
), fills AS (
    SELECT name,
           unnest(['mean', 'median', 'max', 'min']) AS strategy,
           unnest([favg(x), median(x), max(x), min(x)]) AS fill_value
    FROM pruned
    GROUP BY name
), filled AS (
    SELECT strategy, row_no, reading_id, y, name, coalesce(x, fill_value) AS x FROM pruned JOIN fills USING (name)
), outliers AS (
    SELECT strategy, row_no, quantile_cont(x, [0.25, 0.75]) OVER (PARTITION BY strategy) AS q
    FROM filled
    WHERE name = 'oil_temperature'
    QUALIFY x < q[1] - 1.5 * (q[2] - q[1]) OR x > q[2] + 1.5 * (q[2] - q[1])
), scaled AS (
    SELECT * REPLACE ((x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS x)
    FROM filled ANTI JOIN outliers USING (strategy, row_no)
    WINDOW own AS (PARTITION BY strategy, name)
)
SELECT * EXCLUDE (row_no, y), y
FROM scaled
PIVOT (first(x) FOR name IN (
    tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current,
    comp, dv_electric, towers, mpg, lps, pressure_switch, oil_level
))
