WITH asked AS (
    SELECT record_id, file_set,
        [[f.int64_list FOR f IN coalesce(features, []) IF f.name = 'c' || k] FOR k IN range(1, 27)] AS ids,
        [
            [f.float_list FOR f IN coalesce(features, []) IF f.name = if(k = 14, 'label', 'i' || k)]
            FOR k IN range(1, 15)
        ] AS floats
    FROM example_records
), checked AS (
    SELECT *, CASE
        WHEN NOT list_bool_and([len(x) = 1 FOR x IN ids] || [len(x) = 1 FOR x IN floats]) THEN 'bad_names'
        WHEN NOT list_bool_and(
            [len(x[1]) = 1 AND x[1][1] IS NOT NULL FOR x IN ids]
            || [len(x[1]) = 1 AND x[1][1] IS NOT NULL FOR x IN floats]
        ) THEN 'bad_shape'
        WHEN NOT list_bool_and([x[1][1] BETWEEN 0 AND 999 FOR x IN ids] || [isfinite(x[1][1]) FOR x IN floats])
            OR floats[14][1][1] NOT IN (0, 1) THEN 'bad_value'
        ELSE 'ok' END AS status
    FROM asked
)
SELECT record_id, file_set, status,
    CASE WHEN status = 'ok' THEN [x[1][1] FOR x IN ids] END AS sparse_ids,
    CASE WHEN status = 'ok' THEN [x[1][1] FOR x IN floats[1:13]] END AS dense_values,
    CASE WHEN status = 'ok' THEN floats[14][1][1] END AS label
FROM checked
