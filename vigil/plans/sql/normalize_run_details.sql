-- Typed evidence of every stored verdict; key names match case-insensitively, old names mapped.
WITH r AS (
  SELECT *, (details IS NOT NULL AND json_valid(details) AND json_type(details) = 'OBJECT') AS is_obj FROM check_runs),
k AS (
  SELECT *,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) = 'max_date')[1] END AS k_max,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) = 'sla_minutes')[1] END AS k_sla,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) = 'total_rows')[1] END AS k_tot,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) IN ('duplicate_keys', 'num_duplicados'))[1] END AS k_dup,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) IN ('key_columns', 'claves'))[1] END AS k_key,
    CASE WHEN is_obj THEN list_filter(json_keys(details), lambda x: lower(x) = 'error')[1] END AS k_err
  FROM r)
SELECT check_id, check_type, result, executed_at,
  TRY_CAST(replace(details ->> k_max, 'T', ' ') || '+00' AS TIMESTAMPTZ) AS max_date,
  TRY_CAST(details ->> k_sla AS BIGINT) AS sla_minutes,
  TRY_CAST(details ->> k_tot AS BIGINT) AS total_rows,
  TRY_CAST(details ->> k_dup AS BIGINT) AS duplicate_keys,
  details ->> k_key AS key_columns,
  details ->> k_err AS error
FROM k
