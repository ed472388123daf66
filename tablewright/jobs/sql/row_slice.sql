SELECT row_number() OVER (ORDER BY read_at NULLS LAST, reading_id) - 1 AS row_no,
       reading_id, unit_id, read_at, tp3, oil_temperature, y
FROM compressor_readings
QUALIFY row_no < 100 OR row_no - count(*) OVER () // 2 BETWEEN 0 AND 99
