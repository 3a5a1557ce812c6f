-- Distinct feature points (amount to cents) with their baseline cluster and multiplicity.
WITH /*training_feature_rows*/
SELECT c AS window_transactions_count, CAST(round(CAST(a AS DECIMAL(38, 10)), 2) AS DOUBLE) AS window_total_amount,
       f AS window_failed_transactions, CAST(cluster AS INTEGER) AS cluster, COUNT(*) AS transactions
FROM assigned GROUP BY ALL
