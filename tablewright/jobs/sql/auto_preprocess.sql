WITH numbers AS (
    SELECT application_id, name, if(isfinite(raw), raw, NULL) AS x
    FROM loan_applications UNPIVOT INCLUDE NULLS (raw FOR name IN (age, income, amount, dependents, collateral))
    QUALIFY count(x) OVER (PARTITION BY name) * 5 > count(*) OVER (PARTITION BY name)
), texts AS (
    SELECT application_id, name, coalesce(raw, 'Missing') AS category
    FROM loan_applications UNPIVOT INCLUDE NULLS (raw FOR name IN (home, purpose))
    QUALIFY count(raw) OVER (PARTITION BY name) * 5 > count(*) OVER (PARTITION BY name)
), targets AS (
    SELECT application_id, (dense_rank() OVER (ORDER BY outcome) - 1)::INTEGER AS target
    FROM loan_applications
    WHERE outcome IS NOT NULL
), filled AS (
    SELECT application_id, name, coalesce(x, median(x) OVER (PARTITION BY name)) AS x
    FROM numbers SEMI JOIN targets USING (application_id)
), categories AS (
    SELECT name, category, row_number() OVER (PARTITION BY name ORDER BY sum(target) / count(*), category) - 1 AS code
    FROM texts JOIN targets USING (application_id)
    GROUP BY name, category
), age_edges AS (
    SELECT DISTINCT xs[p // 10 + 1] + (xs[(p + 9) // 10 + 1] - xs[p // 10 + 1]) * (p % 10) / 10 AS edge
    FROM (
        SELECT xs, (len(xs) - 1) * unnest(range(1, 10)) AS p
        FROM (SELECT list(x ORDER BY x) AS xs FROM filled WHERE name = 'age')
    )
    WHERE edge > xs[1]
), features(application_id, feature, x) AS (
    SELECT application_id, name,
           if(name = 'age' AND x IS NOT NULL, (SELECT count(*) FROM age_edges WHERE edge < x), x)
    FROM filled
    UNION ALL
    SELECT application_id, name, code FROM texts JOIN categories USING (name, category) WHERE name = 'purpose'
    UNION ALL
    SELECT application_id, 'home_' || c.category, (t.category = c.category)::INTEGER
    FROM texts t JOIN categories c USING (name)
    WHERE name = 'home'
), outliers AS (
    SELECT application_id, quantile_cont(x, [0.25, 0.75]) OVER () AS q
    FROM filled
    WHERE name = 'amount'
    QUALIFY x < q[1] - 1.5 * (q[2] - q[1]) OR x > q[2] + 1.5 * (q[2] - q[1])
)
SELECT application_id,
       feature,
       (x - min(x) OVER own) / coalesce(nullif(max(x) OVER own - min(x) OVER own, 0), 1) AS value,
       target,
       'full' AS split
FROM features JOIN targets USING (application_id) ANTI JOIN outliers USING (application_id)
WINDOW own AS (PARTITION BY feature)
