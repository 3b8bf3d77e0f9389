WITH sound AS (
    SELECT line_no, string_split(line, ',') AS f
    FROM census_lines
    WHERE len(f) = 43
        AND list_bool_and([
            regexp_full_match(f[place], '(-?[0-9]+(\.[0-9]+)?)?')
            FOR place IN [2, 4, 5, 7, 18, 19, 20, 26, 32, 38, 40, 41, 42]
        ])
), fields AS (
    SELECT line_no, unnest(range(1, 44)) AS place, nullif(unnest(f), '') AS value,
        place IN (2, 7, 18, 19, 20, 26, 32, 38, 40, 41, 42) AS is_dense
    FROM sound
), ranked AS (
    SELECT *, dense_rank() OVER (
        PARTITION BY place
        ORDER BY CASE WHEN place IN (4, 5) THEN coalesce(try_cast(value AS DOUBLE), -1) END,
            CASE WHEN place NOT IN (4, 5) THEN coalesce(value, '-1') END
    ) - 1 AS id
    FROM fields
    WHERE NOT is_dense AND place NOT IN (1, 9, 43)
), scaled AS (
    SELECT *, coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS share
    FROM (SELECT *, coalesce(try_cast(value AS DOUBLE), 0) AS x FROM fields WHERE is_dense)
    WINDOW own AS (PARTITION BY place)
)
SELECT line_no,
    CASE f[43] WHEN ' 50000+.' THEN 1 WHEN ' - 50000.' THEN 0 END AS label_income,
    (f[9] = ' Never married')::INT AS label_marital,
    sparse_ids,
    dense_values
FROM sound
NATURAL JOIN (SELECT line_no, list(id ORDER BY place) AS sparse_ids FROM ranked GROUP BY 1)
NATURAL JOIN (SELECT line_no, list(share ORDER BY place) AS dense_values FROM scaled GROUP BY 1)
