-- Raw status values with their failure flag and row counts.
SELECT
    transaction_status,
    CASE WHEN transaction_status = 'failed' THEN 1 ELSE 0 END AS is_failed_transaction,
    COUNT(*) AS rows
FROM txn_history
GROUP BY transaction_status
