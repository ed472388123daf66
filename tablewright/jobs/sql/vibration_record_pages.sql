WITH paged AS (
    SELECT *, (row_number() OVER (PARTITION BY channel_name ORDER BY record_id) - 1) // 10000 AS page
    FROM vibration_readings
    WHERE channel_name IS NOT NULL
)
SELECT channel_name,
       page,
       count(*) AS n_records,
       list(struct_pack(record_id, measured_at, velocity, rpm, remark) ORDER BY record_id) AS records
FROM paged
GROUP BY channel_name, page
