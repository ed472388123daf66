WITH counts AS (
    SELECT feature, x,
           count(*) FILTER (split = 'train' AND isfinite(x) AND x <> -999) AS a,
           count(*) FILTER (split = 'test' AND isfinite(x) AND x <> -999) AS b
    FROM particle_events UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^der_|^pri_')))
    GROUP BY feature, x
), gaps AS (
    SELECT *, sum(a) OVER upto / nullif(sum(a) OVER whole, 0) - sum(b) OVER upto / nullif(sum(b) OVER whole, 0) AS gap
    FROM counts
    WINDOW whole AS (PARTITION BY feature), upto AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_test, max(abs(gap)) AS ks_distance
FROM gaps
GROUP BY feature
