WITH first_pass AS (
    SELECT *, quantile_cont(if(isfinite(oil_temperature), oil_temperature, NULL), [0.25, 0.75]) OVER () AS a
    FROM compressor_readings
    QUALIFY isfinite(oil_temperature) IS NOT TRUE
         OR oil_temperature BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])
), second_pass AS (
    SELECT *, quantile_cont(if(isfinite(tp3), tp3, NULL), [0.25, 0.75]) OVER () AS b
    FROM first_pass
    QUALIFY isfinite(tp3) IS NOT TRUE OR tp3 BETWEEN b[1] - 1.5 * (b[2] - b[1]) AND b[2] + 1.5 * (b[2] - b[1])
), third_pass AS (
    SELECT *, quantile_cont(if(isfinite(dv_pressure), dv_pressure, NULL), [0.25, 0.75]) OVER () AS c
    FROM second_pass
    QUALIFY isfinite(dv_pressure) IS NOT TRUE
         OR dv_pressure BETWEEN c[1] - 1.5 * (c[2] - c[1]) AND c[2] + 1.5 * (c[2] - c[1])
)
SELECT reading_id, unit_id, oil_temperature, tp3, dv_pressure, y FROM third_pass
