-- The history after appending every stored verdict twice to an empty history.
SELECT *, CAST(executed_at AS DATE) AS executed_date FROM check_runs
UNION ALL
SELECT *, CAST(executed_at AS DATE) AS executed_date FROM check_runs
