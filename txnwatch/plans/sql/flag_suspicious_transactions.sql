-- Verdict per deduplicated transaction: fraud windows among its two sliding windows.
WITH /*decoded_topic*/
SELECT transaction_id, sender_account, transaction_timestamp, transaction_amount, windows_flagged,
       windows_flagged > 0 AS is_fraud
FROM verdicts
