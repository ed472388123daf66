SELECT channel_name,
       count(*) AS n_records,
       list(struct_pack(record_id, measured_at, velocity, rpm, remark) ORDER BY record_id) AS records
FROM vibration_readings
WHERE channel_name IS NOT NULL
GROUP BY channel_name
