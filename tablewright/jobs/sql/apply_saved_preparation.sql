WITH loans AS (
    SELECT * REPLACE (coalesce(home, 'Missing') AS home, coalesce(purpose, 'Missing') AS purpose),
           outcome IS NOT NULL AS learns,
           dense_rank() OVER (ORDER BY outcome NULLS LAST) - 1 AS target
    FROM loan_applications
), purposes AS (
    SELECT purpose, row_number() OVER (ORDER BY sum(target) / count(*), purpose) - 1 AS code
    FROM loans
    WHERE learns
    GROUP BY purpose
), features(application_id, learns, feature, x) AS (
    SELECT application_id, learns, name,
           if(isfinite(raw), raw, median(if(learns AND isfinite(raw), raw, NULL)) OVER (PARTITION BY name))
    FROM loans UNPIVOT INCLUDE NULLS (raw FOR name IN (age, income, amount, dependents))
    UNION ALL
    SELECT application_id, learns, 'purpose', code FROM loans LEFT JOIN purposes USING (purpose)
    UNION ALL
    SELECT application_id, learns, 'home_' || known, (home = known)::INTEGER
    FROM (SELECT *, unnest((SELECT list(DISTINCT home) FROM loans WHERE learns)) AS known FROM loans)
), learned AS (
    SELECT feature, min(x) AS low, max(x) AS high FROM features WHERE learns GROUP BY feature
)
SELECT application_id, feature, (x - low) / if(high = low, 1, high - low) AS value
FROM features LEFT JOIN learned USING (feature)
WHERE NOT learns
