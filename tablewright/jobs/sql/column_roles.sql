WITH numbers AS (
    SELECT column_name, count(DISTINCT x + 0.0) FILTER (isfinite(x)) AS n_distinct
    FROM loan_applications
    UNPIVOT INCLUDE NULLS (
        x FOR column_name IN (age, income, amount, rate, balance, term_months, dependents, open_loans, collateral)
    )
    GROUP BY column_name
), roles AS (
    SELECT column_name, if(n_distinct < 10, 'discrete', 'continuous') AS column_role, n_distinct FROM numbers
    UNION ALL
    SELECT column_name, 'categorical', count(DISTINCT x)
    FROM loan_applications UNPIVOT INCLUDE NULLS (x FOR column_name IN (home, purpose, employer, desk_code))
    GROUP BY column_name
)
SELECT *, (count(*) OVER (PARTITION BY column_role))::INTEGER AS n_in_role FROM roles
