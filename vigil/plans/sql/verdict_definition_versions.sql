-- The deciding change of each distinct verdict's check up to its run.
WITH runs AS (SELECT DISTINCT * FROM check_runs),
numbered AS (SELECT *, row_number() OVER () AS i FROM runs),
usable AS (SELECT DISTINCT check_id, seq, action, changed_at FROM definition_changes WHERE action IN ('INSERT', 'DELETE')),
decided AS (
  SELECT i, max(seq) AS seq, arg_max(action = 'INSERT', seq * 2 + (action = 'INSERT')::INT) AS present
  FROM numbered JOIN usable USING (check_id) WHERE changed_at <= executed_at GROUP BY i)
SELECT check_id, executed_at, result,
       CASE WHEN present THEN 'CHANGED' WHEN seq IS NOT NULL THEN 'DROPPED'
            WHEN check_id IN (SELECT check_id FROM check_definitions WHERE check_id IS NOT NULL) THEN 'INITIAL' ELSE 'UNKNOWN' END AS state,
       seq AS version_seq
FROM numbered LEFT JOIN decided USING (i)
