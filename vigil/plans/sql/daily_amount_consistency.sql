-- Per UTC day: source orders by created_at against the latest landed order versions by order_ts.
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) AS rn FROM landed_orders)
  WHERE rn = 1),
s AS (SELECT CAST(created_at AS DATE) AS day, count(*) AS n, sum(CAST(amount AS DECIMAL(18,2))) AS a
      FROM source_orders GROUP BY 1),
t AS (SELECT CAST(order_ts AS DATE) AS day, count(*) AS n, sum(CAST(amount AS DECIMAL(18,2))) AS a
      FROM latest WHERE order_ts IS NOT NULL GROUP BY 1),
j AS (SELECT coalesce(s.day, t.day) AS day, coalesce(s.n, 0) AS sn, coalesce(t.n, 0) AS tn, s.a AS sa, t.a AS ta
      FROM s FULL OUTER JOIN t ON s.day = t.day),
p AS (SELECT day, 'n_orders' AS metric, CAST(sn AS DECIMAL(38,6)) AS sv, CAST(tn AS DECIMAL(38,6)) AS tv FROM j
      UNION ALL SELECT day, 'amount', CAST(sa AS DECIMAL(38,6)), CAST(ta AS DECIMAL(38,6)) FROM j),
d AS (SELECT *, CASE WHEN sv = 0 AND tv = 0 THEN 0.0 WHEN sv = 0 OR tv = 0 THEN 1.0
                     ELSE round(CAST(abs(sv - tv) AS DOUBLE) / CAST(abs(sv) AS DOUBLE), 12) END AS rel_diff
      FROM p WHERE sv IS NOT NULL AND tv IS NOT NULL)
SELECT day, metric, sv AS source_value, tv AS target_value, rel_diff,
       CASE WHEN rel_diff > 0.05 THEN 'KO' ELSE 'OK' END AS result
FROM d
