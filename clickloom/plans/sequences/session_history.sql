WITH events AS (
    SELECT DISTINCT event_id, user_id, item_id, cate_id, click, event_time
    FROM behavior_log
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), paused AS (
    SELECT *,
        event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS pause
    FROM events
    WHERE click = 1 AND item_id != 0
), clicks AS (
    SELECT *,
        count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY user_id ORDER BY event_time, event_id) AS session
    FROM paused
), earlier AS (
    SELECT e.event_id, c.event_time AS click_time, c.event_id AS click_id, c.item_id, c.cate_id,
        max(c.session) OVER (PARTITION BY e.event_id) - c.session AS rank
    FROM events e JOIN clicks c ON c.user_id = e.user_id AND (c.event_time, c.event_id) < (e.event_time, e.event_id)
), listed AS (
    SELECT event_id, max(rank) + 1 AS sessions,
        list(struct_pack(rank, item_id, cate_id) ORDER BY click_time, click_id) AS past
    FROM (SELECT event_id FROM events) LEFT JOIN earlier USING (event_id)
    GROUP BY event_id
)
SELECT event_id, least(coalesce(sessions, 0), 5)::INT AS sess_length,
    list_resize([coalesce(x.item_id, 0) FOR x IN past IF x.rank = 0][-10:], 10, 0) AS sess_0_item,
    list_resize([coalesce(x.cate_id, 0) FOR x IN past IF x.rank = 0][-10:], 10, 0) AS sess_0_cate_id,
    list_resize([coalesce(x.item_id, 0) FOR x IN past IF x.rank = 1][-10:], 10, 0) AS sess_1_item,
    list_resize([coalesce(x.cate_id, 0) FOR x IN past IF x.rank = 1][-10:], 10, 0) AS sess_1_cate_id,
    list_resize([coalesce(x.item_id, 0) FOR x IN past IF x.rank = 2][-10:], 10, 0) AS sess_2_item,
    list_resize([coalesce(x.cate_id, 0) FOR x IN past IF x.rank = 2][-10:], 10, 0) AS sess_2_cate_id,
    list_resize([coalesce(x.item_id, 0) FOR x IN past IF x.rank = 3][-10:], 10, 0) AS sess_3_item,
    list_resize([coalesce(x.cate_id, 0) FOR x IN past IF x.rank = 3][-10:], 10, 0) AS sess_3_cate_id,
    list_resize([coalesce(x.item_id, 0) FOR x IN past IF x.rank = 4][-10:], 10, 0) AS sess_4_item,
    list_resize([coalesce(x.cate_id, 0) FOR x IN past IF x.rank = 4][-10:], 10, 0) AS sess_4_cate_id
FROM listed
