WITH graded AS (
    SELECT quality, maker_grade FROM wine_samples WHERE quality IS NOT NULL AND maker_grade IS NOT NULL
), classes AS (
    SELECT list_distinct(list(quality) || list(maker_grade)) AS known FROM graded
), square AS (
    SELECT actual, unnest(known) AS predicted FROM (SELECT unnest(known) AS actual, known FROM classes)
)
SELECT actual, predicted, count(quality) AS n
FROM square LEFT JOIN graded ON quality = actual AND maker_grade = predicted
GROUP BY actual, predicted
