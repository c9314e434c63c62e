-- Active valid checks without a verdict in the day before 2024-02-01 UTC.
WITH v AS (SELECT *, CASE
    WHEN check_id IS NULL OR check_name IS NULL OR check_type IS NULL OR schedule IS NULL
         OR (check_type IS DISTINCT FROM 'CONSISTENCY' AND (target_schema IS NULL OR target_table IS NULL)) THEN 'missing_required'
    WHEN count(*) OVER (PARTITION BY check_id) > 1 THEN 'duplicate_id'
    WHEN check_type NOT IN ('FRESHNESS', 'UNIQUENESS', 'CONSISTENCY') THEN 'unsupported_type'
    WHEN check_type IN ('FRESHNESS', 'UNIQUENESS') AND (columns_key IS NULL OR regexp_matches(columns_key, '^\s*$')) THEN 'missing_columns_key'
    WHEN check_type = 'FRESHNESS' AND (reference_value IS NULL OR reference_value < 0) THEN 'missing_sla'
    WHEN check_type = 'CONSISTENCY' AND (consistency_source_query IS NULL OR regexp_matches(consistency_source_query, '^\s*$')
         OR consistency_target_query IS NULL OR regexp_matches(consistency_target_query, '^\s*$')) THEN 'missing_query'
  END AS reason FROM check_definitions),
c AS (SELECT * FROM v WHERE reason IS NULL AND coalesce(is_active, true)),
r AS (SELECT check_id, max(executed_at) FILTER (WHERE executed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00') AS last_executed_at,
             count(*) FILTER (WHERE executed_at >= TIMESTAMPTZ '2024-01-31 00:00:00+00' AND executed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00') AS recent
      FROM check_runs GROUP BY check_id)
SELECT c.check_id, c.check_name, c.check_type, r.last_executed_at FROM c LEFT JOIN r ON r.check_id = c.check_id
WHERE coalesce(r.recent, 0) = 0
