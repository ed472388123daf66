WITH cells AS (
    SELECT row_no, reading_id, name, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT row_number() OVER () AS row_no, * FROM compressor_readings)
    UNPIVOT INCLUDE NULLS (raw FOR name IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
), deciles AS (
    SELECT name, xs[1] AS low,
           [xs[p // 10 + 1] + (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1]) * (p % 10) / 10
            FOR p IN [(len(xs) - 1) * i FOR i IN range(1, 10)]] AS found
    FROM (SELECT name, list(x ORDER BY x) FILTER (x IS NOT NULL) AS xs FROM cells GROUP BY name)
), cuts AS (
    SELECT name, [edge FOR edge IN list_distinct(found) IF edge > low] AS edges FROM deciles
), binned AS (
    SELECT row_no, reading_id, name, if(x IS NULL, NULL, len([edge FOR edge IN edges IF edge < x]))::INTEGER AS below
    FROM cells JOIN cuts USING (name)
)
SELECT * EXCLUDE (row_no)
FROM binned
PIVOT (first(below) AS bin FOR name IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
