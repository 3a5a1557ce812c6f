-- Rejected topic messages per UTC broker day and reason, with their share of the day's messages.
WITH /*decoded_topic*/,
d AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS append_day, reject_reason FROM decoded_topic)
SELECT append_day, reject_reason AS reason, COUNT(*) AS messages,
       100.0 * COUNT(*) / (SELECT COUNT(*) FROM d d2 WHERE d2.append_day = d.append_day) AS share_pct
FROM d WHERE reject_reason IS NOT NULL
GROUP BY append_day, reject_reason
