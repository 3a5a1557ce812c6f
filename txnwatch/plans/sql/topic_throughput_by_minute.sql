-- Messages per broker minute with valid, rejected, late and redelivered counts.
WITH /*decoded_topic*/,
ordered AS (
    SELECT *, MAX(transaction_timestamp) OVER (ORDER BY "timestamp", "partition", "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high,
           ROW_NUMBER() OVER (PARTITION BY transaction_id ORDER BY "timestamp", "partition", "offset") AS delivery
    FROM decoded_topic WHERE reject_reason IS NULL
),
valid AS (
    SELECT date_trunc('minute', "timestamp") AS m,
           COUNT(*) FILTER (WHERE transaction_timestamp < high - INTERVAL 10 SECOND) AS late,
           COUNT(*) FILTER (WHERE delivery > 1) AS redelivered
    FROM ordered GROUP BY 1
),
everything AS (
    SELECT date_trunc('minute', "timestamp") AS m, COUNT(*) AS messages,
           COUNT(*) FILTER (WHERE reject_reason IS NULL) AS valid
    FROM decoded_topic GROUP BY 1
)
SELECT e.m AS append_minute, e.messages, e.valid, e.messages - e.valid AS rejected,
       COALESCE(v.late, 0) AS late, COALESCE(v.redelivered, 0) AS redelivered
FROM everything e LEFT JOIN valid v USING (m)
