-- Daily profile of the training extract: volume, large amounts, failures, bursts, hot sender.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
),
t AS (SELECT *, CAST(ts AS DATE) AS event_day, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS w FROM h WHERE ts IS NOT NULL),
daily AS (
    SELECT event_day, COUNT(*) AS transactions,
           COUNT(*) FILTER (WHERE transaction_amount > 5000) AS large_amount,
           COUNT(*) FILTER (WHERE transaction_status = 'failed') AS failed
    FROM t GROUP BY event_day
),
hot AS (
    SELECT event_day, MAX(n) AS hot FROM (
        SELECT event_day, sender_account, COUNT(*) AS n FROM t WHERE sender_account IS NOT NULL GROUP BY ALL
    ) GROUP BY event_day
),
bursts AS (
    SELECT CAST(make_timestamp(w * 60000000) AS DATE) AS event_day, COUNT(*) AS burst_windows, SUM(n) AS burst_transactions
    FROM (SELECT w, sender_account, COUNT(*) AS n FROM t GROUP BY w, sender_account)
    WHERE n >= 3
    GROUP BY 1
)
SELECT d.event_day, d.transactions, d.large_amount, d.failed,
       CAST(COALESCE(b.burst_windows, 0) AS BIGINT) AS burst_windows,
       CAST(COALESCE(b.burst_transactions, 0) AS BIGINT) AS burst_transactions,
       CAST(COALESCE(hot.hot, 0) AS DOUBLE) / d.transactions AS hot_sender_share
FROM daily d
LEFT JOIN hot USING (event_day)
LEFT JOIN bursts b USING (event_day)
