-- Training rows per cluster of the 'baseline' model, with share and role.
WITH h AS (
    SELECT *,
        CASE WHEN regexp_full_match(transaction_timestamp,
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
             THEN TRY_CAST(transaction_timestamp AS TIMESTAMP) END AS ts
    FROM txn_history
),
t AS (SELECT *, CAST(floor(epoch_us(ts) / 60000000) AS BIGINT) AS w FROM h WHERE ts IS NOT NULL),
win AS (
    SELECT w, sender_account, COUNT(*) AS c, SUM(transaction_amount) AS a,
           COUNT(*) FILTER (WHERE transaction_status = 'failed') AS f
    FROM t GROUP BY w, sender_account
),
r AS (
    SELECT ROW_NUMBER() OVER () AS id, win.c, win.a, win.f FROM t
    JOIN win ON t.w = win.w AND t.sender_account IS NOT DISTINCT FROM win.sender_account
    WHERE win.a IS NOT NULL
),
m AS (SELECT DISTINCT * FROM kmeans_centres WHERE model_name = 'baseline'),
d AS (
    SELECT r.id, m.cluster, m.role,
        CASE WHEN sigma_count = 0 THEN 0 ELSE ((c - centre_count) / sigma_count) ^ 2 END
      + CASE WHEN sigma_amount = 0 THEN 0 ELSE ((a - centre_amount) / sigma_amount) ^ 2 END
      + CASE WHEN sigma_failed = 0 THEN 0 ELSE ((f - centre_failed) / sigma_failed) ^ 2 END AS dist
    FROM r, m
),
a AS (
    SELECT cluster, role FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY dist, cluster) AS k FROM d
    ) WHERE k = 1
),
s AS (SELECT cluster, role, COUNT(*) AS transactions FROM a GROUP BY cluster, role)
SELECT cluster, role, transactions,
       floor((transactions * 20000 + SUM(transactions) OVER ()) / (2 * SUM(transactions) OVER ())) / 100.0 AS percentage
FROM s
