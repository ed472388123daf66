SELECT column_name, count(x) AS n, count(DISTINCT x) AS n_distinct, if(n > 0, entropy(x), NULL) AS entropy_bits
FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications)
UNPIVOT INCLUDE NULLS (
    x FOR column_name IN (term_months, dependents, open_loans, home, purpose, employer, desk_code, note, outcome)
)
GROUP BY column_name
