-- Run volume, outcomes, pass rate, transitions and pass/run times per check.
WITH r AS (SELECT DISTINCT * FROM check_runs),
s AS (SELECT check_id, executed_at, result, CASE result WHEN 'OK' THEN 0 WHEN 'KO' THEN 1 WHEN 'ERROR' THEN 3 ELSE 2 END AS sev FROM r),
runs AS (SELECT check_id, executed_at, arg_max(result, sev) AS result FROM s GROUP BY 1, 2),
l AS (SELECT *, lag(executed_at) OVER w AS pe, lag(result) OVER w AS pr FROM runs WINDOW w AS (PARTITION BY check_id ORDER BY executed_at))
SELECT check_id, CAST(count(*) AS BIGINT) AS n_runs,
  CAST(count(*) FILTER (WHERE result = 'OK') AS BIGINT) AS n_ok,
  CAST(count(*) FILTER (WHERE result = 'KO') AS BIGINT) AS n_ko,
  CAST(count(*) FILTER (WHERE result = 'ERROR') AS BIGINT) AS n_error,
  count(*) FILTER (WHERE result = 'OK') / count(*) AS ok_rate,
  CAST(count(*) FILTER (WHERE pe IS NOT NULL AND result IS DISTINCT FROM pr) AS BIGINT) AS n_transitions,
  max(executed_at) FILTER (WHERE result = 'OK') AS last_ok_at,
  min(executed_at) AS first_run_at, max(executed_at) AS last_run_at
FROM l GROUP BY check_id
