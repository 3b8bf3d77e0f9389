WITH filled AS (
    SELECT impression_id,
        [if(isfinite(x), x, 0) FOR x IN [i1, i2, i3, i4, i5, i6, i7, i8, i9, i10, i11, i12, i13]] AS counts
    FROM ad_log
)
SELECT impression_id,
    [(x - 3.0) / 4.2 FOR x IN counts] AS transformed,
    [len([edge FOR edge IN [1, 10, 100, 1000] IF edge <= x])::INT FOR x IN counts] AS buckets
FROM filled
