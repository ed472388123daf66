WITH modes AS (
    SELECT name, x
    FROM loan_applications UNPIVOT (x FOR name IN (home, purpose, employer))
    GROUP BY name, x
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, x) = 1
), usual AS (
    SELECT dependents FROM loan_applications WHERE dependents IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
)
SELECT application_id,
       coalesce(home, (SELECT x FROM modes WHERE name = 'home')) AS home,
       coalesce(purpose, (SELECT x FROM modes WHERE name = 'purpose')) AS purpose,
       coalesce(employer, (SELECT x FROM modes WHERE name = 'employer')) AS employer,
       coalesce(dependents, (FROM usual)) AS dependents,
       if(isfinite(collateral), collateral, 0) AS collateral,
       coalesce(balance, 0) AS balance
FROM loan_applications
