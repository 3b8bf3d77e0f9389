WITH cut AS (
    SELECT sample_id, coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], [])[-4:] AS kept
    FROM history_samples
)
SELECT sample_id,
    [coalesce(kept[slot], 0) FOR slot IN range(1, 5)] AS padded,
    len(kept)::INT AS kept_length,
    [slot <= len(kept) FOR slot IN range(1, 5)] AS length_mask,
    [coalesce(kept[slot], 0) != 0 FOR slot IN range(1, 5)] AS id_mask
FROM cut
