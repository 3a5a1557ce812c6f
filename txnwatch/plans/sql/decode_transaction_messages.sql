-- Typed rows of every valid topic message.
WITH /*decoded_topic*/
SELECT "partition", "offset", message_key, transaction_id, transaction_timestamp, transaction_amount,
       sender_account, receiver_account, transaction_type, transaction_status, is_failed_transaction
FROM decoded_topic WHERE reject_reason IS NULL
