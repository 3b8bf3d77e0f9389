SELECT date_trunc('hour', served_at) AS hour_start, model_name, task, count(*) AS n,
    avg(label) AS label_mean, avg(pred) AS prediction_mean, avg(abs(pred - label)) AS mae,
    avg(if(task = 'rating', (pred - label) ** 2, -ln(greatest(if(label = 1, pred, 1 - pred), 1e-15)))) AS loss
FROM (SELECT DISTINCT * FROM served_predictions WHERE served_at IS NOT NULL)
WHERE task IN ('ctr', 'ctcvr') AND label IN (0, 1) AND pred BETWEEN 0 AND 1
    OR task = 'rating' AND isfinite(label) AND isfinite(pred)
GROUP BY hour_start, model_name, task
