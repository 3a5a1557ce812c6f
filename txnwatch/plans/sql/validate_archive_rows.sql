-- Counts of the archive's data-quality issues, every issue listed.
WITH c AS (
    SELECT
        COUNT(*) FILTER (WHERE transaction_timestamp IS NULL OR transaction_amount IS NULL OR sender_account IS NULL
                          OR receiver_account IS NULL OR transaction_type IS NULL OR transaction_status IS NULL) AS null_field,
        COUNT(*) FILTER (WHERE transaction_amount <= 0) AS nonpositive_amount,
        COUNT(*) FILTER (WHERE transaction_status IS NOT NULL AND transaction_status NOT IN ('completed', 'failed')) AS noncanonical_status,
        COUNT(*) FILTER (WHERE transaction_type IS NOT NULL
                          AND transaction_type NOT IN ('transfer', 'payment', 'deposit', 'purchase', 'donation')) AS noncanonical_type,
        COUNT(*) FILTER (WHERE sender_account = receiver_account) AS self_transfer,
        COUNT(*) FILTER (WHERE written_at < transaction_timestamp) AS written_before_event,
        COUNT(*) FILTER (WHERE transaction_timestamp < TIMESTAMPTZ '2026-03-02 00:00:00+00'
                            OR transaction_timestamp >= TIMESTAMPTZ '2026-03-06 00:00:00+00') AS outside_span
    FROM txn_archive
)
SELECT issue, CAST(rows AS BIGINT) AS rows FROM c
UNPIVOT (rows FOR issue IN (null_field, nonpositive_amount, noncanonical_status, noncanonical_type,
                            self_transfer, written_before_event, outside_span))
