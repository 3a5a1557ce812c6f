-- Counts of the training extract's nine data-quality issues, every issue listed.
WITH g AS (
    SELECT transaction_id, transaction_timestamp, transaction_amount, sender_account, receiver_account,
           transaction_type, transaction_status, COUNT(*) AS n
    FROM txn_history
    GROUP BY ALL
),
c AS (
    SELECT
        SUM(n) FILTER (WHERE transaction_id IS NULL) AS null_id,
        SUM(n - 1) AS repeated_row,
        SUM(n) FILTER (WHERE NOT COALESCE(
            regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
            AND TRY_CAST(transaction_timestamp AS TIMESTAMP) IS NOT NULL, FALSE)) AS bad_timestamp,
        SUM(n) FILTER (WHERE transaction_amount IS NULL) AS null_amount,
        SUM(n) FILTER (WHERE transaction_amount <= 0) AS nonpositive_amount,
        SUM(n) FILTER (WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('completed', 'failed')) AS noncanonical_status,
        SUM(n) FILTER (WHERE transaction_type IS NOT NULL
                        AND transaction_type NOT IN ('transfer', 'payment', 'deposit', 'purchase', 'donation')) AS noncanonical_type,
        SUM(n) FILTER (WHERE sender_account = receiver_account) AS self_transfer,
        SUM(n) FILTER (WHERE regexp_matches(transaction_id, '^\s|\s$') OR regexp_matches(transaction_timestamp, '^\s|\s$')
                          OR regexp_matches(sender_account, '^\s|\s$') OR regexp_matches(receiver_account, '^\s|\s$')
                          OR regexp_matches(transaction_type, '^\s|\s$') OR regexp_matches(transaction_status, '^\s|\s$'))
            AS untrimmed_text
    FROM g
)
SELECT issue, CAST(COALESCE(rows, 0) AS BIGINT) AS rows FROM c
UNPIVOT INCLUDE NULLS (rows FOR issue IN (null_id, repeated_row, bad_timestamp, null_amount, nonpositive_amount,
                                          noncanonical_status, noncanonical_type, self_transfer, untrimmed_text))
