-- Publishing and decoding gives back every complete history row.
SELECT transaction_id, transaction_timestamp, transaction_amount, sender_account, receiver_account,
       transaction_type, transaction_status
FROM txn_history
WHERE transaction_id IS NOT NULL AND transaction_timestamp IS NOT NULL AND transaction_amount IS NOT NULL
  AND sender_account IS NOT NULL AND receiver_account IS NOT NULL AND transaction_type IS NOT NULL
  AND transaction_status IS NOT NULL
