-- Transactions per pair of (sliding verdict, one-minute tumbling verdict) under the baseline model.
WITH /*decoded_topic*/,
tumbling AS (
    SELECT epoch_us(transaction_timestamp) // 60000000 * 60000000 AS w, sender_account,
           COUNT(*) AS c, SUM(transaction_amount) AS a, SUM(is_failed_transaction) AS f
    FROM deduplicated GROUP BY ALL
),
scored AS (
    SELECT w, sender_account, role = 'fraud' AS fraud FROM (
        SELECT t.*, m.cluster, m.role,
               ROW_NUMBER() OVER (PARTITION BY t.w, t.sender_account ORDER BY
                   CASE WHEN m.sigma_count = 0 THEN 0 ELSE ((t.c - m.centre_count) / m.sigma_count) * ((t.c - m.centre_count) / m.sigma_count) END
                 + CASE WHEN m.sigma_amount = 0 THEN 0 ELSE ((t.a - m.centre_amount) / m.sigma_amount) * ((t.a - m.centre_amount) / m.sigma_amount) END
                 + CASE WHEN m.sigma_failed = 0 THEN 0 ELSE ((t.f - m.centre_failed) / m.sigma_failed) * ((t.f - m.centre_failed) / m.sigma_failed) END,
                 m.cluster) AS k
        FROM tumbling t, centres m WHERE m.model_name = 'baseline'
    ) WHERE k = 1
)
SELECT v.windows_flagged > 0 AS sliding_fraud, s.fraud AS tumbling_fraud, COUNT(*) AS transactions
FROM verdicts v
JOIN scored s ON s.w = epoch_us(v.transaction_timestamp) // 60000000 * 60000000 AND s.sender_account = v.sender_account
GROUP BY ALL
