WITH asked AS (
    UNPIVOT (
        SELECT DISTINCT coalesce(substr(hour_code, 7), '-1') AS hour,
            coalesce(COLUMNS(* EXCLUDE (click, hour_code, device_ip))::VARCHAR, '-1')
        FROM mobile_log
    ) ON COLUMNS(* EXCLUDE id) INTO NAME feature VALUE token
), found AS (
    SELECT id, feature, linear_weight::DOUBLE AS w, embedding::DOUBLE[] AS v
    FROM asked a LEFT JOIN embedding_weights e ON table_name = 'mobile/' || feature AND e.token = a.token
), singles AS (
    SELECT id, (21 - count(w))::INT AS unknown_features, sum(w) AS total FROM found GROUP BY id
), pairs AS (
    SELECT id, sum(list_dot_product(a.v, b.v)) AS total
    FROM found a JOIN found b USING (id)
    WHERE a.feature < b.feature
    GROUP BY id
)
SELECT id, unknown_features, coalesce(singles.total, 0) + coalesce(pairs.total, 0) AS logit,
    1 / (1 + exp(-logit)) AS pred
FROM singles LEFT JOIN pairs USING (id)
