WITH events AS (
    SELECT DISTINCT event_id, user_id, item_id, cate_id, click, event_time
    FROM behavior_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), kept AS (
    SELECT *
    FROM events
    WHERE click = 1 AND item_id != 0
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY event_time DESC, event_id DESC) <= 20
)
SELECT user_id,
    list_resize(list(item_id ORDER BY event_time, event_id), 20, 0) AS hist_item_id,
    list_resize(list(coalesce(cate_id, 0) ORDER BY event_time, event_id), 20, 0) AS hist_cate_id,
    count(*)::INT AS seq_length,
    max(event_time) AS last_click_time
FROM kept
GROUP BY user_id
