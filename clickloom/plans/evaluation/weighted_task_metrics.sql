WITH used AS (
    SELECT DISTINCT *, if(isfinite(sample_weight), sample_weight, 1) AS w,
        if(task = 'rating', (pred - label) ** 2, -ln(greatest(if(label = 1, pred, 1 - pred), 1e-15))) AS row_loss
    FROM served_predictions
    WHERE w > 0 AND (
        task IN ('ctr', 'ctcvr') AND label IN (0, 1) AND pred BETWEEN 0 AND 1
        OR task = 'rating' AND isfinite(label) AND isfinite(pred)
    )
), ranked AS (
    SELECT *,
        sum(w * (1 - label)) OVER (PARTITION BY model_name, task ORDER BY pred)
            - sum(w * (1 - label)) OVER (PARTITION BY model_name, task, pred) / 2 AS beaten
    FROM used
)
SELECT model_name, task, sum(w) AS weight_sum, sum(w * label) / sum(w) AS label_mean,
    sum(w * pred) / sum(w) AS prediction_mean, sum(w * row_loss) / sum(w) AS loss,
    if(task = 'rating', NULL, sum(w * label * beaten) / nullif(sum(w * label) * sum(w * (1 - label)), 0)) AS auc
FROM ranked
GROUP BY model_name, task
