WITH per_class AS (
    SELECT count(*) FILTER (quality = maker_grade) AS hits,
           count(*) FILTER (quality = grade) AS support,
           if(hits = 0, 0, hits / count(*) FILTER (maker_grade = grade)) AS p,
           if(hits = 0, 0, hits / support) AS r,
           if(hits = 0, 0, 2 * p * r / (p + r)) AS f
    FROM (SELECT *, unnest(list_distinct([quality, maker_grade])) AS grade FROM wine_samples)
    WHERE quality IS NOT NULL AND maker_grade IS NOT NULL
    GROUP BY grade
)
SELECT unnest(['micro', 'macro', 'weighted']) AS averaging,
       sum(support)::BIGINT AS n,
       sum(hits) / n AS accuracy,
       unnest([accuracy, avg(p), sum(p * support) / n]) AS "precision",
       unnest([accuracy, avg(r), sum(r * support) / n]) AS recall,
       unnest([accuracy, avg(f), sum(f * support) / n]) AS f1
FROM per_class
HAVING count(*) > 0
