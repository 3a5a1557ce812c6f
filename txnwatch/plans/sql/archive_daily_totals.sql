-- Daily archive volume and value by type and status.
SELECT
    CAST(timezone('UTC', transaction_timestamp) AS DATE) AS event_day,
    transaction_type,
    transaction_status,
    COUNT(*) AS transactions,
    CAST(SUM(transaction_amount) AS DECIMAL(38, 2)) AS total_amount,
    COUNT(DISTINCT sender_account) AS senders
FROM txn_archive
WHERE transaction_timestamp IS NOT NULL
GROUP BY 1, 2, 3
