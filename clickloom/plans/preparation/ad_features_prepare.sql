WITH ad_values AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^c[0-9]+$'), '-1') FROM ad_log)
    ON COLUMNS('^c[0-9]+$') INTO NAME feature VALUE token
), counts AS (
    UNPIVOT (SELECT impression_id, coalesce(COLUMNS('^i[0-9]+$'), 0) FROM ad_log)
    ON COLUMNS('^i[0-9]+$') INTO NAME feature VALUE raw
), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY feature ORDER BY token) - 1 AS id FROM ad_values
), scaled AS (
    SELECT *, coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS share
    FROM (SELECT *, if(isfinite(raw), raw, 0) AS x FROM counts)
    WINDOW own AS (PARTITION BY feature)
)
SELECT impression_id, label, sparse_ids, dense_values
FROM ad_log
NATURAL JOIN (SELECT impression_id, list(id ORDER BY feature[2:]::INT) AS sparse_ids FROM ranked GROUP BY 1)
NATURAL JOIN (SELECT impression_id, list(share ORDER BY feature[2:]::INT) AS dense_values FROM scaled GROUP BY 1)
