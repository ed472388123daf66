SELECT sample_id,
       split,
       CASE WHEN w.quality < 4 THEN 4 WHEN w.quality > 8 THEN 8 ELSE w.quality END AS quality,
       coalesce(w.quality NOT BETWEEN 4 AND 8, false) AS recoded
FROM wine_samples w
