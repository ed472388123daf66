WITH meanings AS (
    SELECT column_name, lower(trim(spelling, ' ')) AS plain, min(canonical) AS canonical
    FROM value_synonyms
    GROUP BY ALL
)
SELECT application_id,
       coalesce(h.canonical, lower(trim(l.home, ' '))) AS home,
       coalesce(p.canonical, lower(trim(l.purpose, ' '))) AS purpose,
       CASE WHEN regexp_full_match(l.due_on, ' *(\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d) *')
            THEN try_strptime(replace(trim(l.due_on), '/', '-'), '%Y-%m-%d')
            WHEN regexp_full_match(l.due_on, ' *\d\d?/\d\d?/\d{4} *')
            THEN try_strptime(trim(l.due_on), '%m/%d/%Y') END::DATE AS due_on
FROM loan_applications l
LEFT JOIN meanings h ON h.column_name = 'home' AND h.plain = lower(trim(l.home, ' '))
LEFT JOIN meanings p ON p.column_name = 'purpose' AND p.plain = lower(trim(l.purpose, ' '))
