WITH ad_values AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^c[0-9]+$'), '-1') FROM ad_log)
    ON COLUMNS('^c[0-9]+$') INTO NAME feature VALUE token
), stored AS (
    SELECT table_name[4:] AS feature, token, linear_weight::DOUBLE ** 2 AS squared_weight,
        list_sum([x::DOUBLE ** 2 FOR x IN embedding]) AS squared_length
    FROM embedding_weights
    WHERE table_name LIKE 'ad/%'
), looked_up AS (
    SELECT feature, sum(squared_length) AS total FROM ad_values JOIN stored USING (feature, token) GROUP BY feature
)
SELECT feature, count(token) AS stored_rows,
    1e-5 * coalesce(sum(squared_length), 0) AS table_penalty,
    1e-5 * coalesce(sum(squared_weight), 0) AS linear_penalty,
    1e-5 / 2 * coalesce(max(total), 0) AS lookup_penalty
FROM (SELECT 'c' || range AS feature FROM range(1, 27))
LEFT JOIN stored USING (feature)
LEFT JOIN looked_up USING (feature)
GROUP BY feature
