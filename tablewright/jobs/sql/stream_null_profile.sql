SELECT unit_id,
       column_name,
       count(*) AS n_rows,
       count(*) FILTER (isfinite(x) IS NOT TRUE) AS n_missing,
       n_missing / n_rows AS missing_ratio,
       n_missing * 10 >= n_rows * 3 AS is_sparse
FROM compressor_readings
UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (reading_id, unit_id, read_at, received_at, y))))
GROUP BY unit_id, column_name
