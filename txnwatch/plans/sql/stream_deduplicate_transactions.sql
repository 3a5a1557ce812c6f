-- Each transaction once, as the streaming de-duplicator appends it.
WITH /*decoded_topic*/
SELECT transaction_id, transaction_timestamp, transaction_amount, sender_account,
       receiver_account, transaction_type, transaction_status, is_failed_transaction
FROM deduplicated
