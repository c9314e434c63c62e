-- Every change-feed row with the first quarantine rule it fails, NULL when clean.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY seq, check_id, check_name, check_type, target_schema, target_table,
             source_schema, source_table, columns_key, reference_value, consistency_source_query, consistency_target_query,
             threshold_diff, where_clause, schedule, is_active, created_at, updated_at, created_by, updated_by, action,
             is_update, changed_at) AS copy FROM definition_changes),
c AS (SELECT seq, check_id, bool_or(action = 'DELETE') AS has_del, bool_or(action = 'INSERT') AS has_ins
      FROM definition_changes WHERE check_id IS NOT NULL GROUP BY seq, check_id)
SELECT r.seq, r.check_id, r.action, r.is_update,
  CASE WHEN r.check_id IS NULL THEN 'missing_key'
       WHEN r.action IS NULL OR r.action NOT IN ('INSERT', 'DELETE') THEN 'bad_action'
       WHEN r.copy > 1 THEN 'replay'
       WHEN coalesce(r.is_update, false) AND NOT (coalesce(c.has_del, false) AND coalesce(c.has_ins, false)) THEN 'broken_update'
  END AS reason
FROM r LEFT JOIN c ON c.seq IS NOT DISTINCT FROM r.seq AND c.check_id = r.check_id
