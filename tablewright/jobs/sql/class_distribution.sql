WITH classes(table_name, class_value) AS (
    SELECT 'compressor_readings', y::VARCHAR FROM compressor_readings
    UNION ALL SELECT 'loan_applications', outcome FROM loan_applications
    UNION ALL SELECT 'particle_events', event_class FROM particle_events
    UNION ALL SELECT 'card_payments', is_fraud::VARCHAR FROM card_payments
    UNION ALL SELECT 'wine_samples', quality::VARCHAR FROM wine_samples
)
SELECT table_name, class_value, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY table_name) AS share
FROM classes
WHERE class_value IS NOT NULL
GROUP BY table_name, class_value
