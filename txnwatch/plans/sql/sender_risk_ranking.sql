-- Top 100 senders by flagged transactions, then flagged value, then account.
WITH /*decoded_topic*/,
per_sender AS (
    SELECT sender_account,
           COUNT(*) FILTER (WHERE windows_flagged > 0) AS flagged,
           COUNT(*) AS transactions,
           CAST(COALESCE(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) FILTER (WHERE windows_flagged > 0), 0) AS DECIMAL(38, 2)) AS flagged_amount
    FROM verdicts GROUP BY sender_account
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY flagged DESC, flagged_amount DESC, sender_account) AS INTEGER) AS rank,
       sender_account, flagged, transactions, flagged_amount
FROM per_sender WHERE flagged > 0
ORDER BY rank LIMIT 100
