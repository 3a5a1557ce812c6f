-- Alerts whose id matches no archived transaction and no valid topic message.
WITH /*decoded_topic*/
SELECT a.transaction_id, a.alert_timestamp FROM fraud_alerts a
WHERE a.transaction_id NOT IN (SELECT transaction_id FROM txn_archive)
  AND a.transaction_id NOT IN (SELECT transaction_id FROM decoded_topic WHERE reject_reason IS NULL AND transaction_id IS NOT NULL)
