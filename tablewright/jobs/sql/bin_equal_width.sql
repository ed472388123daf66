WITH cells AS (
    SELECT row_no, reading_id, name, if(isfinite(raw), raw, NULL) AS x
    FROM (SELECT row_number() OVER () AS row_no, * FROM compressor_readings)
    UNPIVOT INCLUDE NULLS (raw FOR name IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
), cuts AS (
    SELECT name, [low + i * ((high - low) / 10) FOR i IN range(1, 10)] AS edges
    FROM (SELECT name, min(x) AS low, max(x) AS high FROM cells GROUP BY name)
), binned AS (
    SELECT row_no, reading_id, name, if(x IS NULL, NULL, len([edge FOR edge IN edges IF edge < x]))::INTEGER AS below
    FROM cells JOIN cuts USING (name)
)
SELECT * EXCLUDE (row_no)
FROM binned
PIVOT (first(below) AS bin FOR name IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
