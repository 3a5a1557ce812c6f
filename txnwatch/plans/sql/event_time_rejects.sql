-- History rows and decoded topic records whose event time cannot be parsed.
WITH /*decoded_topic*/
SELECT 'history' AS source, transaction_id, transaction_timestamp AS raw_value FROM txn_history
WHERE NOT COALESCE(regexp_full_match(transaction_timestamp,
          '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
      AND TRY_CAST(transaction_timestamp AS TIMESTAMP) IS NOT NULL, FALSE)
UNION ALL
SELECT 'topic', transaction_id, event_time_text FROM decoded_topic WHERE reject_reason = 'bad_timestamp'
