-- Active valid checks whose latest verdict is older than twice their schedule interval.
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
c AS (SELECT check_id, schedule,
             TRY_CAST(regexp_extract(schedule, '^\s*([0-9]+)\s+(MINUTE|HOUR|DAY)\s*$', 1, 'i') AS BIGINT) AS n,
             upper(regexp_extract(schedule, '^\s*([0-9]+)\s+(MINUTE|HOUR|DAY)\s*$', 2, 'i')) AS unit
      FROM v WHERE reason IS NULL AND coalesce(is_active, true) AND regexp_matches(schedule, '^\s*([0-9]+)\s+(MINUTE|HOUR|DAY)\s*$', 'i')),
m AS (SELECT check_id, schedule, n * CASE unit WHEN 'MINUTE' THEN 1 WHEN 'HOUR' THEN 60 ELSE 1440 END AS interval_minutes FROM c WHERE n > 0),
r AS (SELECT check_id, max(executed_at) FILTER (WHERE executed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00') AS last_executed_at
      FROM check_runs GROUP BY check_id)
SELECT m.check_id, m.schedule, CAST(m.interval_minutes AS BIGINT) AS interval_minutes, r.last_executed_at
FROM m LEFT JOIN r ON r.check_id = m.check_id
WHERE r.last_executed_at IS NULL OR r.last_executed_at < TIMESTAMPTZ '2024-02-01 00:00:00+00' - m.interval_minutes * 2 * INTERVAL 1 MINUTE
