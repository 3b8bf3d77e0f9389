WITH ad_values AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^c[0-9]+$'), '-1') FROM ad_log)
    ON COLUMNS('^c[0-9]+$') INTO NAME feature VALUE token
), sizes AS (
    SELECT feature, count(DISTINCT token) AS n
    FROM (SELECT 'c' || range AS feature FROM range(1, 27)) LEFT JOIN ad_values USING (feature)
    GROUP BY feature
)
SELECT feature, n AS vocabulary_size, 5 * n AS hash_size, n + 1 AS padded_size,
    (6 * list_max([k FOR k IN range(1000) IF k * k * k * k <= n]))::INT AS auto_dim
FROM sizes
