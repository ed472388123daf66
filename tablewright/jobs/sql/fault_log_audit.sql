WITH parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, ' *\d\d?/\d\d?/\d{4} \d\d?:\d\d? *')
                 THEN try_strptime(trim(t), '%m/%d/%Y %H:%M') END
            FOR t IN [start_text, end_text]] AS times
    FROM fault_intervals
)
SELECT fault_id, unit_id, start_text, end_text,
       CASE WHEN start_text IS NULL OR end_text IS NULL THEN 'incomplete'
            WHEN list_count(times) < 2 THEN 'unreadable'
            WHEN times[2] < times[1] THEN 'reversed'
            WHEN unit_id IS NULL THEN 'no unit' END AS problem
FROM parsed
WHERE problem IS NOT NULL
