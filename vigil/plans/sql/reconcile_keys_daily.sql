-- Order-id reconciliation for each day of January 2024 (UTC).
WITH days AS (SELECT CAST(range AS INTEGER) AS iteration FROM range(1, 32)),
s AS (SELECT DISTINCT CAST(day(created_at) AS INTEGER) AS d, order_id FROM source_orders
      WHERE CAST(created_at AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
t AS (SELECT DISTINCT CAST(day(order_ts) AS INTEGER) AS d, order_id FROM landed_orders
      WHERE order_ts IS NOT NULL AND CAST(order_ts AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'),
so AS (SELECT d, count(*) AS n FROM (SELECT * FROM s EXCEPT SELECT * FROM t) GROUP BY d),
tao AS (SELECT d, count(*) AS n FROM (SELECT * FROM t EXCEPT SELECT * FROM s) GROUP BY d)
SELECT days.iteration,
       CASE WHEN coalesce(so.n, 0) > 0 OR coalesce(tao.n, 0) > 0 THEN 'KO' ELSE 'OK' END AS result,
       CAST(coalesce(so.n, 0) AS BIGINT) AS source_only, CAST(coalesce(tao.n, 0) AS BIGINT) AS target_only
FROM days LEFT JOIN so ON so.d = days.iteration LEFT JOIN tao ON tao.d = days.iteration
