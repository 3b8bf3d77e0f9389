WITH used AS (
    SELECT DISTINCT * FROM served_predictions
    WHERE task IN ('ctr', 'ctcvr') AND label IN (0, 1) AND pred BETWEEN 0 AND 1
), ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY model_name, task ORDER BY pred)
            + (count(*) OVER (PARTITION BY model_name, task, pred) - 1) / 2 AS middle_rank
    FROM used
)
SELECT model_name, task, count(*) AS n, count(*) FILTER (label = 1) AS positives,
    avg(label) AS label_mean, avg(pred) AS prediction_mean,
    avg(-ln(greatest(if(label = 1, pred, 1 - pred), 1e-15))) AS log_loss,
    (sum(middle_rank * label) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auc
FROM ranked
GROUP BY model_name, task
