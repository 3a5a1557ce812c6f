-- Each alert with its archived transaction and the sender's 24 hours before it.
WITH alerted AS (
    SELECT al.transaction_id, al.alert_timestamp, a.transaction_timestamp, a.transaction_amount, a.sender_account, a.receiver_account
    FROM fraud_alerts al LEFT JOIN txn_archive a USING (transaction_id)
),
earlier AS (
    SELECT t.transaction_id,
           count(*) AS n,
           sum(p.transaction_amount) AS amount,
           count(*) FILTER (WHERE p.transaction_id IN (SELECT transaction_id FROM fraud_alerts)) AS alerts,
           count(*) FILTER (WHERE p.receiver_account = t.receiver_account) AS same
    FROM alerted t JOIN txn_archive p
      ON p.sender_account = t.sender_account
     AND p.transaction_timestamp >= t.transaction_timestamp - INTERVAL 24 HOURS
     AND p.transaction_timestamp < t.transaction_timestamp
    GROUP BY t.transaction_id
)
SELECT t.transaction_id, t.alert_timestamp, t.transaction_timestamp, t.transaction_amount, t.sender_account, t.receiver_account,
       CASE WHEN known THEN coalesce(n, 0) END AS prior_transactions,
       CASE WHEN known THEN coalesce(amount, 0) END::DECIMAL(38, 2) AS prior_amount,
       CASE WHEN known THEN coalesce(alerts, 0) END AS prior_alerts,
       CASE WHEN known AND t.receiver_account IS NOT NULL THEN coalesce(same, 0) > 0 END AS receiver_seen
FROM (SELECT *, sender_account IS NOT NULL AND transaction_timestamp IS NOT NULL AS known FROM alerted) t
LEFT JOIN earlier USING (transaction_id)
