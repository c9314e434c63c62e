-- Most recent verdict of every check; the worst wins at equal times.
WITH r AS (SELECT DISTINCT * FROM check_runs),
s AS (SELECT *, CASE result WHEN 'OK' THEN 0 WHEN 'KO' THEN 1 WHEN 'ERROR' THEN 3 ELSE 2 END AS sev FROM r),
o AS (SELECT *, row_number() OVER (PARTITION BY check_id ORDER BY executed_at DESC, sev DESC) AS rn,
             count(*) OVER (PARTITION BY check_id) AS n FROM s)
SELECT check_id, check_type, executed_at AS last_executed_at, result AS last_result, CAST(n AS BIGINT) AS n_runs FROM o WHERE rn = 1
