-- Every sliding window scored by every frozen model.
WITH /*decoded_topic*/
SELECT model_name, make_timestamp(window_start_us) AS window_start, sender_account,
       c AS window_transactions_count, a AS window_total_amount, f AS window_failed_transactions,
       CAST(cluster AS INTEGER) AS cluster, is_fraud
FROM model_scores
