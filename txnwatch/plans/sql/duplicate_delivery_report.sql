-- Transaction ids delivered in two or more valid messages.
WITH /*decoded_topic*/
SELECT transaction_id, COUNT(*) AS deliveries,
       COUNT(DISTINCT (transaction_timestamp, transaction_amount, sender_account, receiver_account,
                       transaction_type, transaction_status)) AS distinct_records,
       MIN("timestamp") AS first_seen, MAX("timestamp") AS last_seen
FROM decoded_topic WHERE reject_reason IS NULL
GROUP BY transaction_id HAVING COUNT(*) >= 2
