WITH ad_values AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^c[0-9]+$'), '-1') FROM ad_log)
    ON COLUMNS('^c[0-9]+$') INTO NAME feature VALUE token
), found AS (
    SELECT impression_id, feature, linear_weight::DOUBLE AS w, embedding::DOUBLE[] AS v
    FROM ad_values a JOIN embedding_weights e ON table_name = 'ad/' || feature AND e.token = a.token
), singles AS (
    SELECT impression_id, sum(w) AS total FROM found GROUP BY impression_id
), pairs AS (
    SELECT impression_id, sum(list_dot_product(a.v, b.v)) AS total
    FROM found a JOIN found b USING (impression_id)
    WHERE a.feature < b.feature
    GROUP BY impression_id
), filled AS (
    SELECT impression_id,
        [if(isfinite(x), x, 0) FOR x IN [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13]] AS counts,
        (SELECT layer_weights FROM layer_weights WHERE layer = 'ad/scale') AS scale,
        (SELECT layer_weights FROM layer_weights WHERE layer = 'ad/linear') AS wide
    FROM ad_log
), dense AS (
    SELECT impression_id, wide.bias[1] + list_sum([
        wide.kernel[j][1] * (scale.bias[j] + list_sum([counts[i] * scale.kernel[i][j] FOR i IN range(1, 14)]))
        FOR j IN range(1, 14)
    ]) AS total
    FROM filled
)
SELECT impression_id, coalesce(singles.total, 0) + dense.total AS linear_logit, coalesce(pairs.total, 0) AS fm_logit,
    linear_logit + fm_logit AS logit, 1 / (1 + exp(-logit)) AS pred
FROM dense LEFT JOIN singles USING (impression_id) LEFT JOIN pairs USING (impression_id)
