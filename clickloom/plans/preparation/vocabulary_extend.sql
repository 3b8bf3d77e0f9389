WITH entries AS (
    SELECT feature, split_part(line, ',', 2) AS token, arg_min(split_part(line, ',', 1), line_no)::BIGINT AS token_id
    FROM vocabulary_lines
    WHERE regexp_full_match(line, '[0-9]{1,18},[^,]*')
    GROUP BY 1, 2
), unseen AS (
    SELECT feature, token, min(hour_code) AS first_hour
    FROM (UNPIVOT mobile_log ON site_id, app_id, device_model, device_id INTO NAME feature VALUE token)
    ANTI JOIN entries USING (feature, token)
    GROUP BY feature, token
)
SELECT *, false AS is_new FROM entries WHERE feature IN ('site_id', 'app_id', 'device_model', 'device_id')
UNION ALL
SELECT feature, token,
    coalesce(last_id, 0) + row_number() OVER (PARTITION BY feature ORDER BY first_hour NULLS LAST, token), true
FROM unseen LEFT JOIN (SELECT feature, max(token_id) AS last_id FROM entries GROUP BY feature) USING (feature)
