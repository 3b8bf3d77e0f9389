WITH entries AS (
    SELECT feature, split_part(line, ',', 2) AS token, arg_min(split_part(line, ',', 1), line_no)::BIGINT AS token_id
    FROM vocabulary_lines
    WHERE regexp_full_match(line, '[0-9]{1,18},[^,]*')
    GROUP BY 1, 2
), asked AS (
    UNPIVOT (
        SELECT DISTINCT id, coalesce(COLUMNS('^(site_id|site_category|app_id|app_category|device_model)$'), '-1')
        FROM mobile_log
    ) ON COLUMNS(* EXCLUDE id) INTO NAME feature VALUE token
)
SELECT id,
    coalesce(max(token_id) FILTER (feature = 'site_id'), 0) AS site_id_code,
    coalesce(max(token_id) FILTER (feature = 'site_category'), 0) AS site_category_code,
    coalesce(max(token_id) FILTER (feature = 'app_id'), 0) AS app_id_code,
    coalesce(max(token_id) FILTER (feature = 'app_category'), 0) AS app_category_code,
    coalesce(max(token_id) FILTER (feature = 'device_model'), 0) AS device_model_code
FROM asked LEFT JOIN entries USING (feature, token)
GROUP BY id
