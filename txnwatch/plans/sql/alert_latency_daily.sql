-- Daily alert volume and latency statistics; the median is the lower one.
WITH l AS (
    SELECT
        CAST(timezone('UTC', a.alert_timestamp) AS DATE) AS alert_day,
        CAST(floor(epoch_us(a.alert_timestamp) / 1000000.0) - floor(epoch_us(t.transaction_timestamp) / 1000000.0) AS BIGINT)
            AS latency,
        t.transaction_amount
    FROM fraud_alerts a
    JOIN txn_archive t ON a.transaction_id = t.transaction_id
    WHERE a.alert_timestamp IS NOT NULL AND t.transaction_timestamp IS NOT NULL
)
SELECT
    alert_day,
    COUNT(*) AS alerts,
    AVG(latency) AS mean_latency_seconds,
    MIN(latency) AS min_latency_seconds,
    MAX(latency) AS max_latency_seconds,
    list_sort(list(latency))[CAST(ceil(COUNT(*) / 2) AS BIGINT)] AS median_latency_seconds,
    COUNT(*) FILTER (WHERE latency < 0) AS negative_latency,
    CAST(SUM(transaction_amount) AS DECIMAL(38, 2)) AS flagged_amount
FROM l
GROUP BY alert_day
