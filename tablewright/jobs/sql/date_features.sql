WITH texts AS (
    SELECT application_id, column_name, trim(raw, ' ') AS t
    FROM loan_applications UNPIVOT INCLUDE NULLS (raw FOR column_name IN (applied_at, call_time))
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
), paired AS (
    SELECT application_id,
           max(moment) FILTER (column_name = 'applied_at') AS applied,
           max(moment) FILTER (column_name = 'call_time') AS called_at
    FROM moments
    GROUP BY application_id
)
SELECT application_id,
       year(applied)::INTEGER AS applied_at_year,
       month(applied)::INTEGER AS applied_at_month,
       day(applied)::INTEGER AS applied_at_day,
       (isodow(applied) - 1)::INTEGER AS applied_at_dayofweek,
       quarter(applied)::INTEGER AS applied_at_quarter,
       dayofyear(applied)::INTEGER AS applied_at_dayofyear,
       weekofyear(applied)::INTEGER AS applied_at_weekofyear,
       (day(applied) = 1)::INTEGER AS applied_at_is_month_start,
       (applied::DATE = last_day(applied))::INTEGER AS applied_at_is_month_end,
       round_even(epoch_us(applied::TIME) / 100000, 0) / 10 AS applied_at_time_seconds,
       round_even(epoch_us(called_at::TIME) / 100000, 0) / 10 AS call_time_time_seconds
FROM paired
