WITH used AS (
    SELECT *, coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], []) AS items FROM history_samples
), masked AS (
    SELECT sample_id, 'length' AS mask_rule, items FROM used
    UNION ALL
    SELECT sample_id, 'nonzero', [id FOR id IN coalesce(hist_item_id, []) IF id != 0] FROM used
), found AS (
    SELECT sample_id, mask_rule, list(coalesce(item_vec, repeat([0::FLOAT], 8))::DOUBLE[]) AS vectors
    FROM (SELECT *, unnest(items) AS item_id FROM masked) LEFT JOIN item_catalog USING (item_id)
    GROUP BY sample_id, mask_rule
)
SELECT sample_id, mask_rule, len(items)::INT AS slots,
    [coalesce(list_sum([v[c] FOR v IN vectors]), 0) FOR c IN range(1, 9)] AS sum_vec,
    [total / (len(items) + 1e-8) FOR total IN sum_vec] AS mean_vec,
    [coalesce(list_max([v[c] FOR v IN vectors]), -1e9) FOR c IN range(1, 9)] AS max_vec
FROM masked LEFT JOIN found USING (sample_id, mask_rule)
