SELECT reading_id,
       CASE WHEN isfinite(tp3) AND tp3 > 0 THEN ln(tp3) END AS tp3_log,
       CASE WHEN isfinite(reservoirs) AND reservoirs > 0 THEN ln(reservoirs) END AS reservoirs_log,
       CASE WHEN isfinite(tp3) AND tp3 <> 0 THEN 1 / tp3 END AS tp3_reciprocal,
       CASE WHEN isfinite(dv_pressure) AND dv_pressure >= 0 THEN sqrt(dv_pressure) END AS dv_pressure_root,
       CASE WHEN isfinite(oil_temperature) AND oil_temperature >= 0 THEN pow(oil_temperature, 0.3) END
           AS oil_temperature_power,
       motor_current,
       y,
       (len([x FOR x IN [tp3, reservoirs, tp3, dv_pressure, oil_temperature] IF isfinite(x)])
           - list_count([tp3_log, reservoirs_log, tp3_reciprocal, dv_pressure_root, oil_temperature_power]))::INTEGER
           AS n_invalid
FROM compressor_readings
