-- One metrics row, each transaction counted once with its any-window verdict.
WITH /*decoded_topic*/,
r AS (
    SELECT windows_flagged > 0 AS fraud, is_failed_transaction = 1 AS failed,
           epoch(TIMESTAMP '2026-03-06 00:00:00')::BIGINT - epoch_us(transaction_timestamp) // 1000000 AS lat,
           round(CAST(transaction_amount AS DECIMAL(38, 10)), 2) AS cents
    FROM verdicts
)
SELECT COUNT(*) AS total_transactions_count,
       COUNT(*) FILTER (WHERE fraud) AS fraud_transactions_count,
       CAST(COALESCE(SUM(lat) FILTER (WHERE fraud), 0) AS BIGINT) AS total_detection_time,
       CAST(COALESCE(SUM(cents) FILTER (WHERE NOT fraud), 0) AS DECIMAL(38, 2)) AS total_normal_amount,
       CAST(COALESCE(SUM(cents) FILTER (WHERE fraud), 0) AS DECIMAL(38, 2)) AS total_fraud_amount,
       COUNT(*) FILTER (WHERE NOT fraud AND failed) AS normal_failed_count,
       COUNT(*) FILTER (WHERE fraud AND failed) AS fraud_failed_count,
       TIMESTAMP '2026-03-06 00:00:00' AS updated_at
FROM r
