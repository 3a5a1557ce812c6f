-- All-time sums of the stored metrics counters and the latest update.
SELECT
    CAST(COALESCE(SUM(total_transactions_count), 0) AS BIGINT) AS total_transactions_count,
    CAST(COALESCE(SUM(fraud_transactions_count), 0) AS BIGINT) AS fraud_transactions_count,
    CAST(COALESCE(SUM(total_detection_time), 0) AS BIGINT) AS total_detection_time,
    CAST(COALESCE(SUM(total_normal_amount), 0) AS BIGINT) AS total_normal_amount,
    CAST(COALESCE(SUM(total_fraud_amount), 0) AS BIGINT) AS total_fraud_amount,
    CAST(COALESCE(SUM(normal_failed_count), 0) AS BIGINT) AS normal_failed_count,
    CAST(COALESCE(SUM(fraud_failed_count), 0) AS BIGINT) AS fraud_failed_count,
    MAX(updated_at) AS updated_at
FROM scorer_metrics
