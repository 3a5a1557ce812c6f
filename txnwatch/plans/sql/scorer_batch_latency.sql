-- Alerts go to the first metrics row at or after their time; percentiles are values at a whole position.
WITH owned AS (
    SELECT (SELECT min(m.updated_at) FROM scorer_metrics m WHERE m.updated_at >= al.alert_timestamp) AS updated_at,
           CAST(floor(epoch_us(al.alert_timestamp) / 1000000) AS BIGINT) - CAST(floor(epoch_us(a.transaction_timestamp) / 1000000) AS BIGINT) AS latency
    FROM fraud_alerts al LEFT JOIN txn_archive a USING (transaction_id)
),
per_batch AS (
    SELECT updated_at, count(*) AS alerts, list_sort(list(latency) FILTER (WHERE latency IS NOT NULL)) AS l
    FROM owned WHERE updated_at IS NOT NULL GROUP BY updated_at
)
SELECT m.updated_at,
       (epoch_us(m.updated_at) - epoch_us(lag(m.updated_at) OVER (ORDER BY m.updated_at))) / 1e6 AS seconds_since_previous,
       m.total_transactions_count::BIGINT AS rows_scored,
       coalesce(alerts, 0) AS alerts_written,
       coalesce(len(l), 0) AS timed_alerts,
       l[(len(l) * 50 + 99) // 100] AS p50_latency_seconds,
       l[(len(l) * 95 + 99) // 100] AS p95_latency_seconds,
       l[len(l)] AS max_latency_seconds
FROM scorer_metrics m LEFT JOIN per_batch USING (updated_at)
