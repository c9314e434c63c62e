-- Active valid checks of each type per monitored table.
WITH v AS (SELECT *, CASE
    WHEN check_id IS NULL OR check_name IS NULL OR check_type IS NULL OR schedule IS NULL
         OR (check_type IS DISTINCT FROM 'CONSISTENCY' AND (target_schema IS NULL OR target_table IS NULL)) THEN 'missing_required'
    WHEN count(*) OVER (PARTITION BY check_id) > 1 THEN 'duplicate_id'
    WHEN check_type NOT IN ('FRESHNESS', 'UNIQUENESS', 'CONSISTENCY') THEN 'unsupported_type'
    WHEN check_type IN ('FRESHNESS', 'UNIQUENESS') AND (columns_key IS NULL OR regexp_matches(columns_key, '^\s*$')) THEN 'missing_columns_key'
    WHEN check_type = 'FRESHNESS' AND (reference_value IS NULL OR reference_value < 0) THEN 'missing_sla'
    WHEN check_type = 'CONSISTENCY' AND (consistency_source_query IS NULL OR regexp_matches(consistency_source_query, '^\s*$')
         OR consistency_target_query IS NULL OR regexp_matches(consistency_target_query, '^\s*$')) THEN 'missing_query'
  END AS reason FROM check_definitions)
SELECT target_schema, target_table,
  CAST(count(*) FILTER (WHERE check_type = 'FRESHNESS') AS BIGINT) AS n_freshness,
  CAST(count(*) FILTER (WHERE check_type = 'UNIQUENESS') AS BIGINT) AS n_uniqueness,
  CAST(count(*) FILTER (WHERE check_type = 'CONSISTENCY') AS BIGINT) AS n_consistency,
  CAST(count(*) AS BIGINT) AS n_active
FROM v WHERE reason IS NULL AND coalesce(is_active, true) GROUP BY target_schema, target_table
