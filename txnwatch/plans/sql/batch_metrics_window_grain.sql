-- One metrics row counting each transaction once per window, amounts truncated to units.
WITH /*decoded_topic*/,
r AS (
    SELECT s.is_fraud AS fraud, t.is_failed_transaction = 1 AS failed,
           epoch(TIMESTAMP '2026-03-06 00:00:00')::BIGINT - epoch_us(t.transaction_timestamp) // 1000000 AS lat,
           round(CAST(t.transaction_amount AS DECIMAL(38, 10)), 2) AS cents
    FROM tx_windows t
    JOIN model_scores s ON s.model_name = 'baseline' AND s.window_start_us = t.window_start_us AND s.sender_account = t.sender_account
)
SELECT COUNT(*) AS total_transactions_count,
       COUNT(*) FILTER (WHERE fraud) AS fraud_transactions_count,
       CAST(COALESCE(SUM(lat) FILTER (WHERE fraud), 0) AS BIGINT) AS total_detection_time,
       CAST(trunc(COALESCE(SUM(cents) FILTER (WHERE NOT fraud), 0)) AS BIGINT) AS total_normal_amount,
       CAST(trunc(COALESCE(SUM(cents) FILTER (WHERE fraud), 0)) AS BIGINT) AS total_fraud_amount,
       COUNT(*) FILTER (WHERE NOT fraud AND failed) AS normal_failed_count,
       COUNT(*) FILTER (WHERE fraud AND failed) AS fraud_failed_count,
       TIMESTAMP '2026-03-06 00:00:00' AS updated_at
FROM r
