-- The alert table after merging this run's alerts (clock 2026-03-06 00:00:00 UTC wins for them).
WITH /*decoded_topic*/,
new_alerts AS (SELECT transaction_id FROM verdicts WHERE windows_flagged > 0)
SELECT transaction_id, TIMESTAMP '2026-03-06 00:00:00' AS alert_timestamp FROM new_alerts
UNION ALL
SELECT transaction_id, timezone('UTC', alert_timestamp) FROM fraud_alerts
WHERE transaction_id NOT IN (SELECT transaction_id FROM new_alerts)
