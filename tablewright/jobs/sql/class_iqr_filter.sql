SELECT payment_id, split, v14, amount, is_fraud
FROM (
    SELECT *, quantile_cont(if(is_fraud = 1 AND isfinite(v14), v14, NULL), [0.25, 0.75]) OVER () AS q
    FROM card_payments
)
WHERE (is_fraud = 1 AND isfinite(v14)) IS NOT TRUE
   OR v14 BETWEEN q[1] - 1.5 * (q[2] - q[1]) AND q[2] + 1.5 * (q[2] - q[1])
