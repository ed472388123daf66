WITH cells AS (
    SELECT row_no, unnest(names) AS name, unnest(range(15)) AS position, unnest(xs) AS x
    FROM (
        SELECT row_number() OVER () AS row_no,
               ['tp2', 'tp3', 'h1', 'dv_pressure', 'reservoirs', 'oil_temperature', 'motor_current', 'comp',
                'dv_electric', 'towers', 'mpg', 'lps', 'pressure_switch', 'oil_level', 'y'] AS names,
               [*COLUMNS(* EXCLUDE (reading_id, unit_id, read_at, received_at))] AS xs
        FROM compressor_readings
    )
)
SELECT a.name AS column_a, b.name AS column_b, count(*) AS n, corr(a.x, b.x) AS r
FROM cells a
JOIN cells b ON a.row_no = b.row_no AND a.position < b.position
WHERE isfinite(a.x) AND isfinite(b.x)
GROUP BY a.name, b.name
HAVING min(a.x) < max(a.x) AND min(b.x) < max(b.x)
