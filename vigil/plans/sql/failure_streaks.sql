-- Per check: consecutive latest runs that did not pass.
WITH r AS (SELECT DISTINCT * FROM check_runs),
s AS (SELECT check_id, executed_at, result, CASE result WHEN 'OK' THEN 0 WHEN 'KO' THEN 1 WHEN 'ERROR' THEN 3 ELSE 2 END AS sev FROM r),
runs AS (SELECT check_id, executed_at, arg_max(result, sev) AS result FROM s GROUP BY 1, 2),
ok AS (SELECT check_id, max(executed_at) FILTER (WHERE result = 'OK') AS ok_at FROM runs GROUP BY 1),
st AS (SELECT runs.check_id, count(*) AS streak, min(executed_at) AS since,
              list_sort(list_distinct(list(result))) AS found, bool_or(result IS NULL) AS has_null
       FROM runs JOIN ok USING (check_id) WHERE ok_at IS NULL OR executed_at > ok_at GROUP BY 1)
SELECT ok.check_id, CAST(coalesce(streak, 0) AS BIGINT) AS streak, since AS streak_since,
       CASE WHEN streak IS NULL THEN []::VARCHAR[] WHEN has_null THEN list_concat([NULL]::VARCHAR[], found) ELSE found END AS streak_results
FROM ok LEFT JOIN st USING (check_id)
