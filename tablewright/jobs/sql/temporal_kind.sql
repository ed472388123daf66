WITH texts AS (
    SELECT column_name, raw, trim(raw, ' ') AS t
    FROM loan_applications UNPIVOT INCLUDE NULLS (raw FOR column_name IN (applied_at, due_on, call_time))
), parts AS (
    SELECT *,
           if(regexp_matches(t, '^\d+:'), '1900-01-01', regexp_extract(t, '^[^ T]*')) AS day_text,
           if(regexp_matches(t, '[ T:]'), upper(regexp_replace(t, '^[^ T:]*[ T]', '')), '0:00') AS time_text
    FROM texts
), moments AS (
    SELECT *,
           CASE WHEN regexp_full_match(day_text, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d')
                THEN try_strptime(replace(day_text, '/', '-'), '%Y-%m-%d')
                WHEN regexp_full_match(day_text, '\d\d?/\d\d?/\d{4}')
                THEN try_strptime(day_text, '%m/%d/%Y') END::DATE
         + CASE WHEN regexp_full_match(time_text, '([01]?\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?')
                THEN try_cast(time_text AS TIME)
                WHEN regexp_full_match(time_text, '\d\d?:\d\d(:\d\d)? ?[AP]M')
                THEN try_strptime(replace(time_text, ' ', ''), ['%I:%M%p', '%I:%M:%S%p'])::TIME END AS moment
    FROM parts
)
SELECT column_name,
       CASE WHEN bool_and(moment::TIME = TIME '00:00:00') THEN 'date'
            WHEN bool_and(moment::DATE = DATE '1900-01-01') THEN 'time'
            WHEN count(moment) > 0 THEN 'both' END AS kind,
       count(moment) AS n_valid,
       count(raw) - count(moment) AS n_invalid,
       count(*) - count(raw) AS n_null
FROM moments
GROUP BY column_name
