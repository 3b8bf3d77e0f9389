WITH parsed AS (
    SELECT line_no, feature, split_part(entry, ',', 2) AS token, split_part(entry, ',', 1)::BIGINT AS token_id
    FROM (SELECT *, if(regexp_full_match(line, '[0-9]{1,18},[^,]*'), line, NULL) AS entry FROM vocabulary_lines)
)
SELECT *, CASE
    WHEN token IS NULL THEN 'malformed'
    WHEN row_number() OVER same_key = 1 THEN 'ok'
    WHEN token_id = first_value(token_id) OVER same_key THEN 'repeat'
    ELSE 'conflict' END AS status
FROM parsed
WINDOW same_key AS (PARTITION BY feature, token ORDER BY line_no)
