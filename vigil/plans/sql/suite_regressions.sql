WITH runs AS (SELECT DISTINCT executed_at FROM suite_results ORDER BY 1 DESC LIMIT 2),
worst AS (
  SELECT check_id, executed_at,
    max(CASE WHEN result = 'OK' THEN 0 WHEN result = 'KO' THEN 1 WHEN result IS NULL THEN 2 ELSE 3 END) AS w
  FROM suite_results WHERE executed_at IN (SELECT executed_at FROM runs) GROUP BY 1, 2)
SELECT n.check_id, CASE n.w WHEN 1 THEN 'KO' ELSE 'ERROR' END AS result, n.executed_at, b.executed_at AS previous_executed_at
FROM worst n JOIN worst b ON n.check_id = b.check_id AND b.executed_at < n.executed_at
WHERE b.w = 0 AND n.w IN (1, 3)
