-- One row per transaction id from its first delivery.
WITH /*decoded_topic*/
SELECT "partition", "offset", transaction_id, transaction_timestamp, transaction_amount, sender_account,
       receiver_account, transaction_type, transaction_status, is_failed_transaction
FROM deduplicated
