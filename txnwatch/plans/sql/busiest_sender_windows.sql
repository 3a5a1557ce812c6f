-- The 20 busiest one-minute sender windows of the training extract.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
),
w AS (
    SELECT make_timestamp(w * 60000000) AS window_start, sender_account,
           COUNT(*) AS window_transactions_count, SUM(transaction_amount) AS window_total_amount
    FROM (SELECT *, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS w FROM h WHERE ts IS NOT NULL)
    GROUP BY w, sender_account
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY window_transactions_count DESC, window_start ASC, sender_account ASC NULLS LAST) AS INTEGER) AS rank,
       window_start, sender_account, window_transactions_count, window_total_amount
FROM w
ORDER BY rank
LIMIT 20
