WITH asked AS (
    UNPIVOT (
        SELECT DISTINCT id,
            coalesce(COLUMNS('^(site_id|site_category|app_id|app_category|device_id|device_model)$'), '-1')
        FROM mobile_log
    ) ON COLUMNS(* EXCLUDE id) INTO NAME feature VALUE token
), found AS (
    SELECT id, coalesce(sum(linear_weight::DOUBLE), 0) AS bias, list(embedding::DOUBLE[]) AS vectors
    FROM asked a LEFT JOIN embedding_weights e ON table_name = 'mixture/' || feature AND e.token = a.token
    GROUP BY id
), summed AS (
    SELECT *, [coalesce(list_sum([v[c] FOR v IN vectors]), 0) FOR c IN range(1, 9)] AS z FROM found
)
SELECT id,
    [exp(x) / list_sum([exp(y) FOR y IN z[1:4]]) FOR x IN z[1:4]] AS region_scores,
    [1 / (1 + exp(-x)) FOR x IN z[5:8]] AS learner_scores,
    list_dot_product(region_scores, learner_scores) / (1 + exp(-bias)) AS pred
FROM summed
