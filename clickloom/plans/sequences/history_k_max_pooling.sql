WITH used AS (
    SELECT *, coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], []) AS items FROM history_samples
), found AS (
    SELECT sample_id, list(coalesce(item_vec, repeat([0::FLOAT], 8))) AS vectors
    FROM (SELECT sample_id, unnest(items) AS item_id FROM used) LEFT JOIN item_catalog USING (item_id)
    GROUP BY sample_id
)
SELECT sample_id, place::INT AS place,
    [list_reverse_sort([v[c] FOR v IN vectors])[place] FOR c IN range(1, 9)] AS top_vec
FROM (SELECT *, unnest(range(1, least(len(vectors), 3) + 1)) AS place FROM found)
