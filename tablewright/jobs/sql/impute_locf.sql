WITH finite AS (
    SELECT reading_id, unit_id, read_at,
           if(isfinite(COLUMNS(* EXCLUDE (reading_id, unit_id, read_at, received_at, y))),
              COLUMNS(* EXCLUDE (reading_id, unit_id, read_at, received_at, y)), NULL)
    FROM compressor_readings
)
SELECT reading_id, unit_id, read_at,
       last_value(COLUMNS(* EXCLUDE (reading_id, unit_id, read_at)) IGNORE NULLS)
           OVER (PARTITION BY unit_id ORDER BY read_at, reading_id)
FROM finite
WHERE read_at IS NOT NULL
UNION ALL
SELECT * FROM finite WHERE read_at IS NULL
