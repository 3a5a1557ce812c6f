-- Final per-sender totals of the streaming aggregate.
WITH /*decoded_topic*/
SELECT sender_account, COUNT(*) AS transactions,
       CAST(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) AS DECIMAL(38, 2)) AS total_amount,
       COUNT(*) FILTER (WHERE transaction_status = 'failed') AS failed,
       MIN(transaction_timestamp) AS first_event, MAX(transaction_timestamp) AS last_event
FROM deduplicated GROUP BY sender_account
