SELECT id, click,
    count(*) OVER () / (count(DISTINCT click) OVER () * count(*) OVER (PARTITION BY click)) AS sample_weight
FROM (SELECT DISTINCT id, click FROM mobile_log WHERE click IN (0, 1))
