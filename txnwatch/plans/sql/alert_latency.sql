-- Seconds from each stored alert's transaction event time to the alert.
SELECT
    a.transaction_id,
    a.alert_timestamp,
    t.transaction_timestamp,
    CAST(floor(epoch_us(a.alert_timestamp) / 1000000.0) - floor(epoch_us(t.transaction_timestamp) / 1000000.0) AS BIGINT)
        AS latency_seconds
FROM fraud_alerts a
JOIN txn_archive t ON a.transaction_id = t.transaction_id
WHERE a.alert_timestamp IS NOT NULL AND t.transaction_timestamp IS NOT NULL
