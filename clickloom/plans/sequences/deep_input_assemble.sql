WITH items AS (
    SELECT item_id, item_vec,
        if(len(pic_vec) = 5 AND len([x FOR x IN pic_vec IF isfinite(x)]) = 5, pic_vec, NULL) AS picture
    FROM item_catalog
)
SELECT event_id,
    coalesce(u.embedding, repeat([0::FLOAT], 10))::DOUBLE[]
        || coalesce(g.embedding, repeat([0::FLOAT], 4))
        || coalesce(item_vec, repeat([0::FLOAT], 8))
        || coalesce(c.embedding, repeat([0::FLOAT], 4))
        || [if(isfinite(pay_score), pay_score, 0)]
        || coalesce(picture, repeat([0::FLOAT], 5)) AS features,
    picture IS NOT NULL AS pic_ok
FROM (SELECT DISTINCT * FROM behavior_log)
LEFT JOIN items USING (item_id)
LEFT JOIN embedding_weights u ON u.table_name = 'shop/user_id' AND u.token = user_id::VARCHAR
LEFT JOIN embedding_weights g ON g.table_name = 'shop/gender' AND g.token = gender::VARCHAR
LEFT JOIN embedding_weights c ON c.table_name = 'shop/cate_id' AND c.token = cate_id::VARCHAR
