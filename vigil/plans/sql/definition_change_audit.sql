-- Per check id: commits, updates and plain deletes, change times, and whether it exists now.
WITH cur AS (
  WITH f AS (SELECT DISTINCT * FROM definition_changes
             WHERE check_id IS NOT NULL AND action IN ('INSERT', 'DELETE')),
  top AS (SELECT check_id, max(seq) AS s FROM f GROUP BY check_id),
  w AS (SELECT f.* FROM f JOIN top ON f.check_id = top.check_id AND f.seq = top.s),
  win AS (SELECT check_id, bool_or(action = 'INSERT') AS ins FROM w GROUP BY check_id),
  ins AS (SELECT check_id, check_name, check_type, target_schema, target_table, source_schema, source_table, columns_key, reference_value, consistency_source_query, consistency_target_query, threshold_diff, where_clause, schedule, is_active, created_at, updated_at, created_by, updated_by FROM (
            SELECT w.*, row_number() OVER (PARTITION BY w.check_id ORDER BY w.check_name) AS rn
            FROM w JOIN win ON w.check_id = win.check_id WHERE win.ins AND w.action = 'INSERT') WHERE rn = 1)
  SELECT check_id, check_name, check_type, target_schema, target_table, source_schema, source_table, columns_key, reference_value, consistency_source_query, consistency_target_query, threshold_diff, where_clause, schedule, is_active, created_at, updated_at, created_by, updated_by FROM check_definitions d WHERE NOT EXISTS (SELECT 1 FROM top WHERE top.check_id = d.check_id)
  UNION ALL SELECT * FROM ins
),
f AS (SELECT DISTINCT * FROM definition_changes WHERE check_id IS NOT NULL AND action IN ('INSERT', 'DELETE'))
SELECT check_id, CAST(count(DISTINCT seq) AS BIGINT) AS n_commits,
       CAST(count(DISTINCT seq) FILTER (WHERE is_update) AS BIGINT) AS n_updates,
       CAST(count(DISTINCT seq) FILTER (WHERE action = 'DELETE' AND NOT is_update) AS BIGINT) AS n_deletes,
       min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       EXISTS (SELECT 1 FROM cur WHERE cur.check_id = f.check_id) AS exists_now
FROM f GROUP BY check_id
