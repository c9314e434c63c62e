-- Consistency verdict of the source and landed order metrics, tolerance 0.05.
WITH s AS (
  SELECT CAST(count(*) AS DECIMAL(38,6)) AS n_orders,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,6)) AS amount
  FROM source_orders),
t AS (
  SELECT CAST(count(DISTINCT order_id) AS DECIMAL(38,6)) AS n_orders,
         CAST(sum(CAST(amount AS DECIMAL(18,2))) AS DECIMAL(38,6)) AS amount
  FROM landed_orders),
p AS (
  SELECT 'n_orders' AS metric, s.n_orders AS sv, t.n_orders AS tv FROM s, t
  UNION ALL SELECT 'amount', s.amount, t.amount FROM s, t),
d AS (
  SELECT metric, sv, tv,
         CASE WHEN sv = 0 AND tv = 0 THEN 0.0 WHEN sv = 0 OR tv = 0 THEN 1.0
              ELSE round(CAST(abs(sv - tv) AS DOUBLE) / CAST(abs(sv) AS DOUBLE), 12) END AS rel_diff
  FROM p WHERE sv IS NOT NULL AND tv IS NOT NULL)
SELECT CASE WHEN bool_or(rel_diff > 0.05) THEN 'KO' ELSE 'OK' END AS result,
       CAST(count(*) AS BIGINT) AS n_metrics,
       map_from_entries(list({'k': metric, 'v': {'source_value': sv, 'target_value': tv, 'rel_diff': rel_diff}})) AS metrics
FROM d
