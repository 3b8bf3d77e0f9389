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
), kept AS (
    SELECT *, (max(session) OVER (PARTITION BY user_id) - session)::INT AS session_rank
    FROM clicks
    QUALIFY session_rank < 5
        AND row_number() OVER (PARTITION BY user_id, session ORDER BY event_time DESC, event_id DESC) <= 10
), placed AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id, session ORDER BY event_time, event_id) - 1)::INT AS slot,
        (SELECT bias::DOUBLE[] FROM layer_weights WHERE layer = 'session/rank') AS by_rank,
        (SELECT bias::DOUBLE[] FROM layer_weights WHERE layer = 'session/slot') AS by_slot,
        (SELECT bias::DOUBLE[] FROM layer_weights WHERE layer = 'session/component') AS by_component
    FROM kept
)
SELECT event_id, user_id, session_rank, slot, [
    coalesce(item_vec[c], 0) + by_rank[session_rank + 1] + by_slot[slot + 1] + by_component[c] FOR c IN range(1, 9)
] AS encoded
FROM placed LEFT JOIN item_catalog USING (item_id)
