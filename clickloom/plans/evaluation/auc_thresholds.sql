WITH used AS (
    SELECT DISTINCT * FROM served_predictions
    WHERE task IN ('ctr', 'ctcvr') AND label IN (0, 1) AND pred BETWEEN 0 AND 1
), called AS (
    SELECT model_name, task, threshold, count(*) AS n,
        count(*) FILTER (label = 1 AND pred > threshold) AS hits,
        count(*) FILTER (label = 0 AND pred > threshold) AS alarms
    FROM (SELECT *, unnest([-1e-7] || [k / 199 FOR k IN range(1, 199)] || [1 + 1e-7]) AS threshold FROM used)
    GROUP BY model_name, task, threshold
), curves AS (
    SELECT model_name, task, n,
        list(hits ORDER BY threshold) AS true_positives, list(alarms ORDER BY threshold) AS false_positives
    FROM called
    GROUP BY model_name, task, n
)
SELECT *, list_sum([
    (false_positives[k] - false_positives[k + 1]) * (true_positives[k] + true_positives[k + 1]) / 2
    FOR k IN range(1, 200)
]) / nullif(true_positives[1] * false_positives[1], 0) AS auc
FROM curves
