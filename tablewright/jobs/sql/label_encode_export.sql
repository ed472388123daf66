WITH blanked AS (
    SELECT event_id, event_class,
           if(isfinite(COLUMNS('^der_|^pri_')), nullif(COLUMNS('^der_|^pri_'), -999), NULL)
    FROM particle_events
), pruned AS (
    SELECT event_id, event_class,
           if(count(COLUMNS('^der_|^pri_')) OVER () * 10 > count(*) OVER () * 7, COLUMNS('^der_|^pri_'), NULL)
    FROM blanked
)
SELECT * EXCLUDE (event_class), (dense_rank() OVER (ORDER BY event_class) - 1)::INTEGER AS target
FROM pruned
WHERE event_class IS NOT NULL
