-- The last fourteen days of the history before 2024-02-01 UTC.
SELECT *, CAST(executed_at AS DATE) AS executed_date FROM check_runs
WHERE executed_at >= TIMESTAMPTZ '2024-01-18 00:00:00+00'
