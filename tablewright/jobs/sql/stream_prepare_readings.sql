WITH cells AS (
    FROM (SELECT row_number() OVER () AS row_no, * EXCLUDE (received_at) FROM compressor_readings)
    UNPIVOT INCLUDE NULLS (raw FOR name IN (COLUMNS(* EXCLUDE (row_no, reading_id, unit_id, read_at, y))))
), learned AS (
    SELECT name, median(raw) AS middle, min(raw) AS low, max(raw) AS high
    FROM cells
    WHERE y IS NOT NULL AND isfinite(raw)
    GROUP BY name
), scaled AS (
    SELECT row_no, reading_id, unit_id, read_at, name,
           (if(isfinite(raw), raw, middle) - low) / if(high = low, 1, high - low) AS x
    FROM cells LEFT JOIN learned USING (name)
)
SELECT * EXCLUDE (row_no)
FROM scaled
PIVOT (first(x) FOR name IN (
    tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current,
    comp, dv_electric, towers, mpg, lps, pressure_switch, oil_level
))
