SELECT id, click, day_text, hour_text,
    [
        dense_rank() OVER (ORDER BY coalesce(hour_text, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(banner_pos, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(site_id, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(site_domain, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(site_category, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(device_conn_type, -1)) - 1
    ] AS context_ids,
    [
        dense_rank() OVER (ORDER BY coalesce(c1, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(device_id, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(device_model, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(device_type, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c14, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c15, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c16, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c17, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c18, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c19, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c20, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(c21, -1)) - 1
    ] AS user_ids,
    [
        dense_rank() OVER (ORDER BY coalesce(app_id, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(app_domain, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(app_category, '-1')) - 1
    ] AS item_ids
FROM (SELECT DISTINCT *, substr(hour_code, 5, 2) AS day_text, substr(hour_code, 7) AS hour_text FROM mobile_log)
