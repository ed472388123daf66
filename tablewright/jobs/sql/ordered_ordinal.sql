WITH named AS (
    SELECT application_id, coalesce(employer, 'Missing') AS employer, outcome FROM loan_applications
), decided AS (
    SELECT employer, dense_rank() OVER (ORDER BY outcome) - 1 AS target FROM named WHERE outcome IS NOT NULL
), codes AS (
    SELECT employer, row_number() OVER (ORDER BY sum(target) / count(*), employer) - 1 AS employer_ordinal
    FROM decided
    GROUP BY employer
)
SELECT application_id, employer, employer_ordinal FROM named LEFT JOIN codes USING (employer)
