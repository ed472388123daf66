WITH intervals AS (
    SELECT unit_id,
           CASE WHEN regexp_full_match(COLUMNS('_text$'), ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d? *')
                THEN try_strptime(trim(COLUMNS('_text$')), '%m/%d/%Y %H:%M') END
    FROM fault_intervals
)
SELECT DISTINCT reading_id, unit_id, read_at,
       (EXISTS (FROM intervals i WHERE i.unit_id = r.unit_id AND r.read_at BETWEEN start_text AND end_text))::INTEGER
           AS fault
FROM compressor_readings r
