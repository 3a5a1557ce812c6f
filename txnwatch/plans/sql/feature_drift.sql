-- Rows, means and the largest gap between the cumulative distributions of each model feature, extract against topic.
WITH /*decoded_topic*/,
/*training_feature_rows*/,
topic_windows AS (
    SELECT count(*) AS c, sum(transaction_amount) AS a, count(*) FILTER (WHERE is_failed_transaction = 1) AS f
    FROM deduplicated GROUP BY epoch_us(transaction_timestamp) // 60000000, sender_account
),
sides AS (
    SELECT 'l' AS side, c, a, f, 1 AS n FROM feature_rows UNION ALL SELECT 'r', c, a, f, c FROM topic_windows
),
points AS (
    SELECT 'window_transactions_count' AS feature, c::DOUBLE AS x, side, n FROM sides
    UNION ALL SELECT 'window_total_amount', a::VARCHAR::DECIMAL(38, 2)::DOUBLE, side, n FROM sides
    UNION ALL SELECT 'window_failed_transactions', f::DOUBLE, side, n FROM sides
),
counted AS (
    SELECT feature, x, coalesce(sum(n) FILTER (WHERE side = 'l'), 0) AS l, coalesce(sum(n) FILTER (WHERE side = 'r'), 0) AS r
    FROM points GROUP BY feature, x
),
running AS (
    SELECT *, sum(l) OVER (PARTITION BY feature ORDER BY x) / sum(l) OVER (PARTITION BY feature) AS fl,
           sum(r) OVER (PARTITION BY feature ORDER BY x) / sum(r) OVER (PARTITION BY feature) AS fr
    FROM counted
)
SELECT feature, sum(l)::BIGINT AS training_rows, sum(r)::BIGINT AS topic_rows, sum(l * x) / sum(l) AS training_mean, sum(r * x) / sum(r) AS topic_mean,
       max(abs(fl - fr)) AS max_gap
FROM running GROUP BY feature
