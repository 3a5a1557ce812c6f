-- Feature vectors [count, amount, failed] and the same divided by their sample deviations.
WITH /*training_feature_rows*/
SELECT transaction_id, window_start,
       [CAST(c AS DOUBLE), a, CAST(f AS DOUBLE)] AS features,
       [CASE WHEN sc = 0 THEN 0.0 ELSE c / sc END, CASE WHEN sa = 0 THEN 0.0 ELSE a / sa END,
        CASE WHEN sf = 0 THEN 0.0 ELSE f / sf END] AS scaled_features
FROM feature_rows, sds
