-- Stored metrics rows that break the counters' rules or repeat the previous row.
WITH m AS (
    SELECT
        *,
        LAG(total_transactions_count) OVER w AS p1,
        LAG(fraud_transactions_count) OVER w AS p2,
        LAG(total_detection_time) OVER w AS p3,
        LAG(total_normal_amount) OVER w AS p4,
        LAG(total_fraud_amount) OVER w AS p5,
        LAG(normal_failed_count) OVER w AS p6,
        LAG(fraud_failed_count) OVER w AS p7
    FROM scorer_metrics
    WINDOW w AS (ORDER BY updated_at)
)
SELECT updated_at, 'null_counter' AS issue FROM m
WHERE total_transactions_count IS NULL OR fraud_transactions_count IS NULL OR total_detection_time IS NULL
   OR total_normal_amount IS NULL OR total_fraud_amount IS NULL OR normal_failed_count IS NULL OR fraud_failed_count IS NULL
UNION ALL
SELECT updated_at, 'negative_counter' FROM m
WHERE total_transactions_count < 0 OR fraud_transactions_count < 0 OR total_detection_time < 0
   OR total_normal_amount < 0 OR total_fraud_amount < 0 OR normal_failed_count < 0 OR fraud_failed_count < 0
UNION ALL
SELECT updated_at, 'fraud_exceeds_total' FROM m WHERE fraud_transactions_count > total_transactions_count
UNION ALL
SELECT updated_at, 'failed_exceeds_class' FROM m
WHERE COALESCE(normal_failed_count > total_transactions_count - fraud_transactions_count, FALSE)
   OR COALESCE(fraud_failed_count > fraud_transactions_count, FALSE)
UNION ALL
SELECT updated_at, 'repeat_of_previous' FROM m
WHERE total_transactions_count = p1 AND fraud_transactions_count = p2 AND total_detection_time = p3
  AND total_normal_amount = p4 AND total_fraud_amount = p5 AND normal_failed_count = p6 AND fraud_failed_count = p7
