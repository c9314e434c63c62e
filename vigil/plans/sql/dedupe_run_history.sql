-- The history without verbatim repeated rows.
SELECT DISTINCT * FROM check_runs
