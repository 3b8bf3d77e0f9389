WITH events AS (
    SELECT DISTINCT event_id, user_id, item_id, cate_id, click, event_time
    FROM behavior_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), earlier AS (
    SELECT *,
        coalesce(list(item_id) FILTER (click = 1 AND item_id != 0) OVER past, [])[-20:] AS items,
        coalesce(list(coalesce(cate_id, 0)) FILTER (click = 1 AND item_id != 0) OVER past, [])[-20:] AS categories
    FROM events
    WINDOW past AS (
        PARTITION BY user_id ORDER BY event_time, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT event_id, user_id, item_id, cate_id, click,
    list_resize(items, 20, 0) AS hist_item_id, list_resize(categories, 20, 0) AS hist_cate_id,
    len(items)::INT AS seq_length
FROM earlier
