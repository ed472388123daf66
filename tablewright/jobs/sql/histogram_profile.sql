WITH cells AS (
    SELECT column_name, x
    FROM compressor_readings
    UNPIVOT (x FOR column_name IN (tp2, tp3, h1, dv_pressure, reservoirs, oil_temperature, motor_current))
    WHERE isfinite(x)
), spans AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS low, max(x) + if(min(x) = max(x), 0.5, 0) AS high
    FROM cells
    GROUP BY column_name
), bins AS (
    SELECT column_name,
           i::INTEGER AS bin,
           low + i * ((high - low) / 30) AS lower_edge,
           if(i = 29, high, low + (i + 1) * ((high - low) / 30)) AS upper_edge
    FROM (SELECT *, unnest(range(30)) AS i FROM spans)
)
SELECT bins.*, count(x) AS n
FROM bins
LEFT JOIN cells ON cells.column_name = bins.column_name AND x >= lower_edge AND (x < upper_edge OR bin = 29)
GROUP BY ALL
