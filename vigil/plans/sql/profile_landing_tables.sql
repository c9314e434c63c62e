-- Exact counts of every column's values, all read as text.
WITH landed AS (SELECT COLUMNS(*)::VARCHAR FROM landed_orders),
source AS (SELECT COLUMNS(*)::VARCHAR FROM source_orders),
batches AS (SELECT COLUMNS(*)::VARCHAR FROM load_batches),
v AS (
  SELECT 'landed_orders' AS table_name, column_name, value FROM landed UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'source_orders', column_name, value FROM source UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL SELECT 'load_batches', column_name, value FROM batches UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))),
c AS (SELECT table_name, column_name, value, count(*) AS n FROM v GROUP BY ALL)
SELECT table_name, column_name, sum(n)::BIGINT AS total_rows, coalesce(sum(n) FILTER (value IS NULL), 0)::BIGINT AS null_rows,
       count(value) AS distinct_values, count(value) FILTER (n > 1) AS repeated_values
FROM c GROUP BY table_name, column_name
