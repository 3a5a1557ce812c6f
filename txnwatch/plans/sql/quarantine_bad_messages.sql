-- Every topic message that cannot become a transaction row, with its reason.
WITH /*decoded_topic*/
SELECT "partition", "offset", reject_reason AS reason,
       CASE WHEN reject_reason = 'bad_timestamp' THEN transaction_id END AS transaction_id
FROM decoded_topic WHERE reject_reason IS NOT NULL
