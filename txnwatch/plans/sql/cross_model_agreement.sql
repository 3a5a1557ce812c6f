-- Transactions per pair of verdicts from the 'baseline' and 'strict' models.
WITH /*decoded_topic*/,
per_tx AS (
    SELECT t.transaction_id,
           bool_or(s.is_fraud) FILTER (WHERE s.model_name = 'baseline') AS baseline_fraud,
           bool_or(s.is_fraud) FILTER (WHERE s.model_name = 'strict') AS strict_fraud
    FROM tx_windows t JOIN model_scores s ON s.window_start_us = t.window_start_us AND s.sender_account = t.sender_account
    GROUP BY t.transaction_id
)
SELECT baseline_fraud, strict_fraud, COUNT(*) AS transactions FROM per_tx GROUP BY ALL
