SELECT *
FROM particle_events
WHERE event_class IS NOT NULL AND isfinite(COLUMNS('^der_|^pri_')) AND COLUMNS('^der_|^pri_') <> -999
