-- The dashboard's one-row summary: counter sums and guarded ratios.
WITH t AS (
    SELECT
        CAST(COALESCE(SUM(total_transactions_count), 0) AS BIGINT) AS tot,
        CAST(COALESCE(SUM(fraud_transactions_count), 0) AS BIGINT) AS fr,
        CAST(COALESCE(SUM(total_detection_time), 0) AS BIGINT) AS det,
        CAST(COALESCE(SUM(total_normal_amount), 0) AS BIGINT) AS na,
        CAST(COALESCE(SUM(total_fraud_amount), 0) AS BIGINT) AS fa,
        CAST(COALESCE(SUM(normal_failed_count), 0) AS BIGINT) AS nf,
        CAST(COALESCE(SUM(fraud_failed_count), 0) AS BIGINT) AS ff,
        MAX(updated_at) AS updated_at
    FROM scorer_metrics
)
SELECT
    tot AS total_transactions_count,
    fr AS fraud_transactions_count,
    CASE WHEN tot > 0 THEN CAST(fr AS DOUBLE) / tot * 100 ELSE 0.0 END AS fraud_transactions_pct,
    CASE WHEN fr > 0 THEN CAST(det AS DOUBLE) / fr ELSE 0.0 END AS avg_detection_time,
    CASE WHEN tot - fr > 0 THEN CAST(na AS DOUBLE) / (tot - fr) ELSE 0.0 END AS avg_normal_amount,
    CASE WHEN fr > 0 THEN CAST(fa AS DOUBLE) / fr ELSE 0.0 END AS avg_fraud_amount,
    CASE WHEN tot - fr > 0 THEN CAST(nf AS DOUBLE) / (tot - fr) * 100 ELSE 0.0 END AS normal_failed_pct,
    CASE WHEN fr > 0 THEN CAST(ff AS DOUBLE) / fr * 100 ELSE 0.0 END AS fraud_failed_pct,
    updated_at
FROM t
