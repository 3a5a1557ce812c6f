-- Every known transaction once; each field from the first of topic, archive and extract that has a value.
WITH /*decoded_topic*/,
topic AS (
    SELECT transaction_id, transaction_timestamp, CASE WHEN abs(transaction_amount) < 1e16 THEN try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)) END AS transaction_amount,
           sender_account, receiver_account, transaction_type, transaction_status
    FROM decoded_topic WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
converted AS (
    SELECT transaction_id,
           CASE WHEN regexp_full_match(transaction_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
                THEN try_cast(transaction_timestamp AS TIMESTAMP) END AS transaction_timestamp,
           CASE WHEN abs(transaction_amount) < 1e16 THEN try_cast(transaction_amount::VARCHAR AS DECIMAL(18, 2)) END AS transaction_amount,
           sender_account, receiver_account, transaction_type, transaction_status
    FROM txn_history WHERE transaction_id IS NOT NULL
),
extract AS (
    SELECT * FROM converted
    QUALIFY row_number() OVER (PARTITION BY transaction_id
        ORDER BY transaction_timestamp DESC NULLS LAST, transaction_amount DESC NULLS LAST, sender_account DESC NULLS LAST,
                 receiver_account DESC NULLS LAST, transaction_type DESC NULLS LAST, transaction_status DESC NULLS LAST) = 1
),
ids AS (SELECT transaction_id FROM topic UNION SELECT transaction_id FROM txn_archive UNION SELECT transaction_id FROM extract)
SELECT i.transaction_id,
       coalesce(t.transaction_timestamp, a.transaction_timestamp::TIMESTAMP, e.transaction_timestamp) AS transaction_timestamp,
       coalesce(t.transaction_amount, a.transaction_amount, e.transaction_amount) AS transaction_amount,
       coalesce(t.sender_account, a.sender_account, e.sender_account) AS sender_account,
       coalesce(t.receiver_account, a.receiver_account, e.receiver_account) AS receiver_account,
       coalesce(t.transaction_type, a.transaction_type, e.transaction_type) AS transaction_type,
       coalesce(t.transaction_status, a.transaction_status, e.transaction_status) AS transaction_status,
       CASE WHEN t.transaction_id IS NOT NULL THEN 'topic' WHEN a.transaction_id IS NOT NULL THEN 'archive' ELSE 'extract' END AS newest_source,
       (t.transaction_id IS NOT NULL)::INT + (a.transaction_id IS NOT NULL)::INT + (e.transaction_id IS NOT NULL)::INT AS sources
FROM ids i LEFT JOIN topic t USING (transaction_id) LEFT JOIN txn_archive a USING (transaction_id) LEFT JOIN extract e USING (transaction_id)
