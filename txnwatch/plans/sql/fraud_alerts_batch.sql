-- Alert rows for flagged transactions, stamped with the run clock.
WITH /*decoded_topic*/
SELECT transaction_id, TIMESTAMP '2026-03-06 00:00:00' AS alert_timestamp FROM verdicts WHERE windows_flagged > 0
