WITH used AS (
    SELECT *, coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], []) AS items FROM history_samples
), slots AS (
    SELECT sample_id, 0 AS slot, item_id, cate_id FROM used
    UNION ALL
    SELECT sample_id, slot, items[slot], hist_cate_id[slot]
    FROM (SELECT *, generate_subscripts(items, 1) AS slot FROM used)
), found AS (
    SELECT sample_id, slot,
        coalesce(item_vec, repeat([0::FLOAT], 8)) || coalesce(embedding, repeat([0::FLOAT], 4)) AS vector
    FROM slots
    LEFT JOIN item_catalog USING (item_id)
    LEFT JOIN embedding_weights ON table_name = 'shop/cate_id' AND token = slots.cate_id::VARCHAR
)
SELECT sample_id, arg_min(vector, slot) AS candidate,
    coalesce(list(vector ORDER BY slot) FILTER (slot > 0), []) AS history
FROM found
GROUP BY sample_id
