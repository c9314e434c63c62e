-- Four consistency cases of orders against lineitem.
WITH s AS (SELECT CAST(count(*) AS DECIMAL(38,6)) AS n, CAST(sum(CAST(o_totalprice AS DECIMAL(18,2))) AS DECIMAL(38,6)) AS a FROM orders),
t AS (SELECT CAST(count(DISTINCT l_orderkey) AS DECIMAL(38,6)) AS n, CAST(sum(CAST(l_extendedprice AS DECIMAL(18,2))) AS DECIMAL(38,6)) AS a FROM lineitem),
d AS (SELECT
  CASE WHEN s.n = 0 AND t.n = 0 THEN 0.0 WHEN s.n = 0 OR t.n = 0 THEN 1.0 ELSE round(CAST(abs(s.n - t.n) AS DOUBLE) / CAST(abs(s.n) AS DOUBLE), 12) END AS dn,
  CASE WHEN s.a = 0 AND t.a = 0 THEN 0.0 WHEN s.a = 0 OR t.a = 0 THEN 1.0 ELSE round(CAST(abs(s.a - t.a) AS DOUBLE) / CAST(abs(s.a) AS DOUBLE), 12) END AS da
  FROM s, t)
SELECT 'C1' AS check_id, CASE WHEN dn > 0.05 THEN 'KO' ELSE 'OK' END AS result, CAST(1 AS BIGINT) AS n_metrics, dn AS max_rel_diff FROM d
UNION ALL SELECT 'C2', CASE WHEN dn > 0.01 THEN 'KO' ELSE 'OK' END, 1, dn FROM d
UNION ALL SELECT 'C3', CASE WHEN greatest(dn, da) > 0.05 THEN 'KO' ELSE 'OK' END, 2, greatest(dn, da) FROM d
UNION ALL SELECT 'C4', CASE WHEN greatest(dn, da) > 0.2 THEN 'KO' ELSE 'OK' END, 2, greatest(dn, da) FROM d
