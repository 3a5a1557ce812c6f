-- Sample standard deviation of each window feature over the per-transaction training rows.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
),
t AS (SELECT *, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS w FROM h WHERE ts IS NOT NULL),
win AS (
    SELECT w, sender_account, COUNT(*) AS c, SUM(transaction_amount) AS a,
           COUNT(*) FILTER (WHERE transaction_status = 'failed') AS f
    FROM t GROUP BY w, sender_account
),
r AS (
    SELECT win.c, win.a, win.f FROM t
    JOIN win ON t.w = win.w AND t.sender_account IS NOT DISTINCT FROM win.sender_account
    WHERE win.a IS NOT NULL
)
SELECT COUNT(*) AS n, stddev_samp(c) AS sd_count, stddev_samp(a) AS sd_amount, stddev_samp(f) AS sd_failed FROM r
