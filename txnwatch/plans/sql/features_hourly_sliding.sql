-- Sender features over one-hour windows sliding every 15 minutes of the training extract.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
),
e AS (
    SELECT h.*, CAST(floor(epoch_us(ts) / 900000000) AS BIGINT) - i AS s
    FROM h, UNNEST(range(4)) AS r(i)
    WHERE ts IS NOT NULL
)
SELECT
    make_timestamp(s * 900000000) AS window_start,
    make_timestamp(s * 900000000 + 3600000000) AS window_end,
    sender_account,
    COUNT(*) AS window_transactions_count,
    SUM(transaction_amount) AS window_total_amount,
    COUNT(*) FILTER (WHERE transaction_status = 'failed') AS window_failed_transactions
FROM e
GROUP BY s, sender_account
