-- Scored and flagged transactions per UTC event hour.
WITH /*decoded_topic*/
SELECT date_trunc('hour', transaction_timestamp) AS event_hour, COUNT(*) AS transactions,
       COUNT(*) FILTER (WHERE windows_flagged > 0) AS flagged,
       COUNT(*) FILTER (WHERE windows_flagged > 0 AND transaction_status = 'failed') AS failed_flagged,
       CAST(COALESCE(SUM(round(CAST(transaction_amount AS DECIMAL(38, 10)), 2)) FILTER (WHERE windows_flagged > 0), 0) AS DECIMAL(38, 2)) AS flagged_amount
FROM verdicts GROUP BY 1
