-- Verdict and one-sided counts of the order_id reconciliation.
WITH s AS (SELECT DISTINCT order_id FROM source_orders),
     t AS (SELECT DISTINCT order_id FROM landed_orders),
     so AS (SELECT count(*) AS n FROM (SELECT * FROM s EXCEPT SELECT * FROM t)),
     tao AS (SELECT count(*) AS n FROM (SELECT * FROM t EXCEPT SELECT * FROM s))
SELECT 0 AS iteration, CASE WHEN so.n > 0 OR tao.n > 0 THEN 'KO' ELSE 'OK' END AS result,
       CAST(so.n AS BIGINT) AS source_only, CAST(tao.n AS BIGINT) AS target_only
FROM so, tao
