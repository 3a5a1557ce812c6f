-- Mean silhouette (squared Euclidean) of the scaled training rows under baseline clusters; the mean
-- distance to a cluster comes from its count, mean and mean squared norm.
WITH /*training_feature_rows*/,
p AS (
    SELECT rid, cluster,
           CASE WHEN sc = 0 THEN 0.0 ELSE c / sc END AS x,
           CASE WHEN sa = 0 THEN 0.0 ELSE a / sa END AS y,
           CASE WHEN sf = 0 THEN 0.0 ELSE f / sf END AS z
    FROM assigned, sds
),
stats AS (
    SELECT cluster, COUNT(*) AS n, AVG(x) AS mx, AVG(y) AS my, AVG(z) AS mz, AVG(x * x + y * y + z * z) AS q
    FROM p GROUP BY cluster
),
d AS (
    SELECT p.rid, p.cluster, s.cluster AS other, s.n,
           p.x * p.x + p.y * p.y + p.z * p.z - 2 * (p.x * s.mx + p.y * s.my + p.z * s.mz) + s.q AS mean_d
    FROM p, stats s
),
per_point AS (
    SELECT rid,
           MAX(mean_d) FILTER (WHERE other = cluster) AS a,
           MIN(mean_d) FILTER (WHERE other <> cluster) AS b,
           MAX(n) FILTER (WHERE other = cluster) AS own_n
    FROM d GROUP BY rid
)
SELECT CASE WHEN (SELECT COUNT(*) FROM stats) < 2 THEN NULL
            ELSE AVG(CASE WHEN own_n = 1 OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) END AS silhouette,
       COUNT(*) AS points
FROM per_point
