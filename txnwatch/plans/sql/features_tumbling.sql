-- Sender features over one-minute tumbling windows of the training extract.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
)
SELECT
    make_timestamp(w * 60000000) AS window_start,
    make_timestamp((w + 1) * 60000000) AS window_end,
    sender_account,
    COUNT(*) AS window_transactions_count,
    SUM(transaction_amount) AS window_total_amount,
    COUNT(*) FILTER (WHERE transaction_status = 'failed') AS window_failed_transactions,
    list_sort(list(transaction_id), 'ASC', 'NULLS LAST') AS transactions_ids
FROM (SELECT *, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS w FROM h WHERE ts IS NOT NULL)
GROUP BY w, sender_account
