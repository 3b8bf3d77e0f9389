WITH ad_values AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^c[0-9]+$'), '-1') FROM ad_log)
    ON COLUMNS('^c[0-9]+$') INTO NAME feature VALUE token
)
SELECT feature, a.token, row_number() OVER (PARTITION BY feature ORDER BY a.token) - 1 AS token_id,
    coalesce(e.embedding, repeat([0::FLOAT], 4)) AS embedding, coalesce(e.linear_weight, 0) AS linear_weight,
    table_name IS NOT NULL AS is_stored
FROM (SELECT DISTINCT feature, token FROM ad_values) a
LEFT JOIN embedding_weights e ON table_name = 'ad/' || feature AND e.token = a.token
