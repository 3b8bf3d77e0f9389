WITH checked AS (
    SELECT sample_id, [
        if(user_id >= 0, NULL, 'user_id'),
        if(gender BETWEEN 0 AND 1, NULL, 'gender'),
        if(item_id >= 0, NULL, 'item_id'),
        if(cate_id BETWEEN 0 AND 40, NULL, 'cate_id'),
        if(isfinite(pay_score), NULL, 'pay_score'),
        if(len(hist_item_id) = 20 AND len([x FOR x IN hist_item_id IF x >= 0]) = 20, NULL, 'hist_item_id'),
        if(len(hist_cate_id) = 20 AND len([x FOR x IN hist_cate_id IF x BETWEEN 0 AND 40]) = 20, NULL, 'hist_cate_id'),
        if(len(hist_weight) = 20 AND len([x FOR x IN hist_weight IF isfinite(x)]) = 20, NULL, 'hist_weight'),
        if(seq_length BETWEEN 0 AND 20, NULL, 'seq_length')
    ] AS names
    FROM history_samples
)
SELECT sample_id, [name FOR name IN names IF name IS NOT NULL] AS failed, list_count(names) = 0 AS is_valid
FROM checked
