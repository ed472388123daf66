SELECT split,
       count(*) FILTER (is_fraud = 1 AND alerted = 1) AS tp,
       count(*) FILTER (is_fraud = 0 AND alerted = 1) AS fp,
       count(*) FILTER (is_fraud = 1 AND alerted = 0) AS fn,
       count(*) FILTER (is_fraud = 0 AND alerted = 0) AS tn,
       (tp + tn) / count(*) AS accuracy,
       if(tp = 0, 0, tp / (tp + fp)) AS "precision",
       if(tp = 0, 0, tp / (tp + fn)) AS recall,
       if(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1
FROM card_payments
WHERE is_fraud IN (0, 1) AND alerted IN (0, 1)
GROUP BY split
