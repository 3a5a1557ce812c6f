-- Flag rate and value per transaction type as stored.
WITH /*decoded_topic*/
SELECT transaction_type, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE windows_flagged > 0) AS flagged,
       100.0 * COUNT(*) FILTER (WHERE windows_flagged > 0) / COUNT(*) AS flagged_pct,
       CAST(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) AS DECIMAL(38, 2)) AS total_amount,
       CAST(COALESCE(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) FILTER (WHERE windows_flagged > 0), 0) AS DECIMAL(38, 2)) AS flagged_amount
FROM verdicts GROUP BY transaction_type
