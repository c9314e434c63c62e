-- Distinct verdicts per check and UTC day by outcome.
SELECT check_id, CAST(executed_at AS DATE) AS run_date,
  CAST(count(*) FILTER (WHERE result = 'OK') AS BIGINT) AS n_ok,
  CAST(count(*) FILTER (WHERE result = 'KO') AS BIGINT) AS n_ko,
  CAST(count(*) FILTER (WHERE result = 'ERROR') AS BIGINT) AS n_error,
  CAST(count(*) FILTER (WHERE result IS NULL OR result NOT IN ('OK', 'KO', 'ERROR')) AS BIGINT) AS n_unknown,
  CAST(count(*) AS BIGINT) AS n_runs
FROM (SELECT DISTINCT * FROM check_runs) GROUP BY 1, 2
