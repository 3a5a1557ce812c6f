-- Valid messages behind a 10-second watermark over everything delivered before them.
WITH /*decoded_topic*/,
ordered AS (
    SELECT *, MAX(transaction_timestamp) OVER (ORDER BY "timestamp", "partition", "offset"
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM decoded_topic WHERE reject_reason IS NULL
)
SELECT "partition", "offset", transaction_id, transaction_timestamp, high - INTERVAL 10 SECOND AS watermark,
       (epoch_us(high - INTERVAL 10 SECOND) - epoch_us(transaction_timestamp)) / 1000000.0 AS lateness_seconds
FROM ordered WHERE transaction_timestamp < high - INTERVAL 10 SECOND
