-- Top 50 receiving accounts by value of flagged transactions sent to them.
WITH /*decoded_topic*/,
per_receiver AS (
    SELECT receiver_account, COUNT(*) AS flagged,
           CAST(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) AS DECIMAL(38, 2)) AS flagged_amount,
           COUNT(DISTINCT sender_account) AS distinct_senders
    FROM verdicts WHERE windows_flagged > 0 GROUP BY receiver_account
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY flagged_amount DESC, receiver_account) AS INTEGER) AS rank,
       receiver_account, flagged, flagged_amount, distinct_senders
FROM per_receiver ORDER BY rank LIMIT 50
