WITH normed AS (
    SELECT *, sqrt(list_sum([x * x FOR x IN features IF isfinite(x)])) AS norm
    FROM (SELECT *, [*COLUMNS(* EXCLUDE (sample_id, split, maker_grade, quality))] AS features FROM wine_samples)
)
SELECT sample_id,
       if(isfinite(COLUMNS(* EXCLUDE (sample_id, split, maker_grade, quality, features, norm))),
          COLUMNS(* EXCLUDE (sample_id, split, maker_grade, quality, features, norm)) / if(norm = 0, 1, norm), NULL),
       quality
FROM normed
