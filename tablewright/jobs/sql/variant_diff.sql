WITH cells AS (
    SELECT event_id, feature, if(isfinite(raw) AND raw <> -999, raw, NULL) AS x
    FROM particle_events UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS('^der_|^pri_')))
), filled AS (
    SELECT event_id, feature, coalesce(x, min(x) OVER own) AS by_min, coalesce(x, max(x) OVER own) AS by_max
    FROM cells
    WINDOW own AS (PARTITION BY feature)
), quartiles AS (
    SELECT *, quantile_cont(by_min, [0.25, 0.75]) OVER () AS a, quantile_cont(by_max, [0.25, 0.75]) OVER () AS b
    FROM filled
    WHERE feature = 'pri_met'
), kept AS (
    SELECT event_id,
           (by_min BETWEEN a[1] - 1.5 * (a[2] - a[1]) AND a[2] + 1.5 * (a[2] - a[1])) IS NOT FALSE AS in_min,
           (by_max BETWEEN b[1] - 1.5 * (b[2] - b[1]) AND b[2] + 1.5 * (b[2] - b[1])) IS NOT FALSE AS in_max
    FROM quartiles
)
SELECT feature,
       count(*) FILTER (in_min AND in_max AND by_min IS NOT DISTINCT FROM by_max) AS n_equal,
       count(*) FILTER (in_min AND in_max AND by_min IS DISTINCT FROM by_max) AS n_different,
       count(*) FILTER (in_min AND NOT in_max) AS n_only_min,
       count(*) FILTER (in_max AND NOT in_min) AS n_only_max
FROM filled JOIN kept USING (event_id)
GROUP BY feature
