WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM compressor_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name,
       count(*) AS n_rows,
       count(*) FILTER (cell IS NULL OR cell IN ('nan', '-nan', 'inf', '-inf')) AS n_missing,
       n_missing / n_rows AS missing_ratio,
       n_missing = 0 AS is_complete,
       n_missing * 10 >= n_rows * 3 AS is_sparse
FROM cells
GROUP BY column_name
