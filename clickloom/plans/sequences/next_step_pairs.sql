WITH steps AS (
    SELECT *, unnest(range(len(coalesce(hist_item_id[1:greatest(coalesce(seq_length, 0), 0)], [])) - 1)) AS step
    FROM history_samples
)
SELECT sample_id, step::INT AS step, hist_item_id[step + 1] AS item_id,
    hist_item_id[step + 2] AS clicked_item_id, neg_hist_item_id[step + 2] AS unclicked_item_id
FROM steps
