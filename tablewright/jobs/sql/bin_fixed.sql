WITH RECURSIVE steps(n, smallest) AS (
    SELECT 0, min(abs(rate)) FROM loan_applications WHERE isfinite(rate) AND rate <> 0
    UNION ALL
    SELECT n + 1, smallest * 10 FROM steps WHERE smallest < 1
)
SELECT application_id,
       balance::BIGINT // 10 * 10 AS balance_bin,
       try_cast(trunc(list_reduce([rate] || [10.0 FOR i IN range(n_shifts)], lambda x, ten: x * ten)) AS BIGINT)
           AS rate_bin,
       n_shifts
FROM (SELECT *, (SELECT max(n) FROM steps) AS n_shifts FROM loan_applications)
