-- Sliding windows with three or more transactions and the baseline model's verdict.
WITH /*decoded_topic*/
SELECT make_timestamp(window_start_us) AS window_start, sender_account, c AS window_transactions_count,
       a AS window_total_amount, is_fraud AS model_flagged
FROM model_scores WHERE model_name = 'baseline' AND c >= 3
