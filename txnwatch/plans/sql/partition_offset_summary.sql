-- Per topic partition: offsets, gaps, counts, append times and largest event delay.
WITH /*decoded_topic*/
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS offset_gaps,
       COUNT(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected,
       MIN("timestamp") AS first_append, MAX("timestamp") AS last_append,
       MAX((epoch_us("timestamp") - epoch_us(transaction_timestamp)) / 1000000.0) FILTER (WHERE reject_reason IS NULL)
           AS max_event_delay_seconds
FROM decoded_topic GROUP BY topic, "partition"
