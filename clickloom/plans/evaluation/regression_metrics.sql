SELECT model_name, count(*) AS n, avg((pred - label) ** 2) AS mse, avg(abs(pred - label)) AS mae,
    avg(label) AS label_mean, avg(pred) AS prediction_mean
FROM (SELECT DISTINCT * FROM served_predictions)
WHERE task = 'rating' AND isfinite(label) AND isfinite(pred)
GROUP BY model_name
