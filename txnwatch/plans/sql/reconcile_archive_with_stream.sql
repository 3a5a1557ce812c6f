-- Archived transactions whose fields differ from the topic's first delivery.
WITH /*decoded_topic*/,
d AS (
    SELECT a.transaction_id, list_sort(list_filter([
        CASE WHEN a.transaction_amount IS NULL OR a.transaction_amount <> round(CAST(t.transaction_amount AS DECIMAL(38, 10)), 2) THEN 'transaction_amount' END,
        CASE WHEN a.receiver_account IS NULL OR a.receiver_account <> t.receiver_account THEN 'receiver_account' END,
        CASE WHEN a.sender_account IS NULL OR a.sender_account <> t.sender_account THEN 'sender_account' END,
        CASE WHEN a.transaction_status IS NULL OR a.transaction_status <> t.transaction_status THEN 'transaction_status' END,
        CASE WHEN a.transaction_timestamp IS NULL OR timezone('UTC', a.transaction_timestamp) <> t.transaction_timestamp THEN 'transaction_timestamp' END,
        CASE WHEN a.transaction_type IS NULL OR a.transaction_type <> t.transaction_type THEN 'transaction_type' END
    ], lambda x: x IS NOT NULL)) AS differing_fields
    FROM txn_archive a JOIN deduplicated t ON a.transaction_id = t.transaction_id
)
SELECT * FROM d WHERE len(differing_fields) > 0
