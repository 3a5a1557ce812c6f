-- The alert table after scoring the archive's sliding sender windows with the baseline model.
WITH a AS (
    SELECT transaction_id, sender_account, epoch_us(transaction_timestamp) AS us,
           CAST(transaction_amount AS DOUBLE) AS amount,
           CASE WHEN transaction_status = 'failed' THEN 1 ELSE 0 END AS failed
    FROM txn_archive
    WHERE transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL AND sender_account IS NOT NULL
),
tw AS (
    SELECT a.*, s FROM (SELECT *, us // 30000000 * 30000000 AS b FROM a) a, UNNEST([a.b, a.b - 30000000]) AS t(s)
),
w AS (SELECT s, sender_account, COUNT(*) AS c, SUM(amount) AS am, SUM(failed) AS f FROM tw GROUP BY s, sender_account),
m AS (SELECT DISTINCT * FROM kmeans_centres WHERE model_name = 'baseline'),
scored AS (
    SELECT s, sender_account, role = 'fraud' AS fraud FROM (
        SELECT w.*, m.cluster, m.role,
               ROW_NUMBER() OVER (PARTITION BY w.s, w.sender_account ORDER BY
                   CASE WHEN m.sigma_count = 0 THEN 0 ELSE ((w.c - m.centre_count) / m.sigma_count) * ((w.c - m.centre_count) / m.sigma_count) END
                 + CASE WHEN m.sigma_amount = 0 THEN 0 ELSE ((w.am - m.centre_amount) / m.sigma_amount) * ((w.am - m.centre_amount) / m.sigma_amount) END
                 + CASE WHEN m.sigma_failed = 0 THEN 0 ELSE ((w.f - m.centre_failed) / m.sigma_failed) * ((w.f - m.centre_failed) / m.sigma_failed) END,
                 m.cluster) AS k
        FROM w, m
    ) WHERE k = 1
),
flagged AS (
    SELECT DISTINCT tw.transaction_id FROM tw JOIN scored USING (s, sender_account) WHERE scored.fraud
)
SELECT transaction_id, TIMESTAMP '2026-03-06 00:00:00' AS alert_timestamp FROM flagged
UNION ALL
SELECT transaction_id, timezone('UTC', alert_timestamp) FROM fraud_alerts
WHERE transaction_id NOT IN (SELECT transaction_id FROM flagged)
