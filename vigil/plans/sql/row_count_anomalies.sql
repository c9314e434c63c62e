-- Runs whose checked row count departs by more than 3 sigma from the up to 20 preceding runs.
WITH r AS (SELECT DISTINCT * FROM check_runs
           WHERE details IS NOT NULL AND json_valid(details) AND json_type(details) = 'OBJECT'),
v AS (SELECT DISTINCT check_id, executed_at,
             TRY_CAST(details ->> list_filter(json_keys(details), lambda x: lower(x) = 'total_rows')[1] AS BIGINT) AS total_rows FROM r),
w AS (SELECT *, count(total_rows) OVER f AS n, avg(total_rows) OVER f AS baseline_mean, stddev_pop(total_rows) OVER f AS baseline_sd
      FROM v WHERE total_rows IS NOT NULL
      WINDOW f AS (PARTITION BY check_id ORDER BY executed_at, total_rows ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING))
SELECT check_id, executed_at, total_rows, baseline_mean, baseline_sd, (total_rows - baseline_mean) / baseline_sd AS z
FROM w WHERE n >= 5 AND baseline_sd > 0 AND abs((total_rows - baseline_mean) / baseline_sd) > 3
