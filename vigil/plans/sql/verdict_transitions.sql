-- Runs whose verdict differs from the previous run of the same check.
WITH r AS (SELECT DISTINCT * FROM check_runs),
s AS (SELECT check_id, executed_at, result, CASE result WHEN 'OK' THEN 0 WHEN 'KO' THEN 1 WHEN 'ERROR' THEN 3 ELSE 2 END AS sev FROM r),
runs AS (SELECT check_id, executed_at, arg_max(result, sev) AS result FROM s GROUP BY 1, 2),
l AS (SELECT *, lag(executed_at) OVER w AS previous_executed_at, lag(result) OVER w AS previous_result
      FROM runs WINDOW w AS (PARTITION BY check_id ORDER BY executed_at))
SELECT check_id, executed_at, previous_executed_at, previous_result, result FROM l
WHERE previous_executed_at IS NOT NULL AND result IS DISTINCT FROM previous_result
