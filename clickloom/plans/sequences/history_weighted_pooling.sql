WITH used AS (
    SELECT *, coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], []) AS items FROM history_samples
), slots AS (
    SELECT sample_id, items[slot] AS item_id, if(isfinite(hist_weight[slot]), hist_weight[slot], 0)::DOUBLE AS raw
    FROM (SELECT *, generate_subscripts(items, 1) AS slot FROM used)
), powers AS (
    SELECT *, exp(raw - max(raw) OVER (PARTITION BY sample_id)) AS power FROM slots
), shares AS (
    SELECT *, power / sum(power) OVER (PARTITION BY sample_id) AS soft FROM powers
), found AS (
    SELECT sample_id, list(struct_pack(raw, soft, item_vec)) AS terms
    FROM shares JOIN item_catalog USING (item_id)
    GROUP BY sample_id
)
SELECT sample_id, normalized,
    [
        coalesce(list_sum([if(normalized, t.soft, t.raw) * t.item_vec[c] FOR t IN terms]), 0) FOR c IN range(1, 9)
    ] AS sum_vec,
    [total / (len(items) + 1e-8) FOR total IN sum_vec] AS mean_vec
FROM (SELECT *, unnest([false, true]) AS normalized FROM used) LEFT JOIN found USING (sample_id)
