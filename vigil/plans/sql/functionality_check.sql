-- Active definitions of the FUNCTIONALITY type (any case or padding), reported as ERROR.
SELECT check_id, check_name, check_type, target_schema, target_table, 'ERROR' AS result,
       CAST(json_object('error', 'unsupported check type: ' || check_type) AS VARCHAR) AS details,
       TIMESTAMPTZ '2024-02-01 00:00:00+00' AS executed_at
FROM check_definitions
WHERE upper(trim(check_type)) = 'FUNCTIONALITY' AND coalesce(is_active, true)
