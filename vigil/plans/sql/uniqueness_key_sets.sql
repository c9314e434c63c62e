-- Uniqueness of five candidate keys of landed_orders.
WITH k1 AS (SELECT count(*) AS n FROM landed_orders GROUP BY row_id),
k2 AS (SELECT count(*) AS n FROM landed_orders GROUP BY order_id),
k3 AS (SELECT count(*) AS n FROM landed_orders GROUP BY order_id, batch_id),
k4 AS (SELECT count(*) AS n FROM landed_orders GROUP BY customer_ref, order_ts),
k5 AS (SELECT count(*) AS n FROM landed_orders GROUP BY coalesce(customer_ref, '?'), order_id),
a AS (
  SELECT 'row_id' AS key_columns, count(*) FILTER (WHERE n > 1) AS d, sum(n) AS t FROM k1
  UNION ALL SELECT 'order_id', count(*) FILTER (WHERE n > 1), sum(n) FROM k2
  UNION ALL SELECT 'order_id, batch_id', count(*) FILTER (WHERE n > 1), sum(n) FROM k3
  UNION ALL SELECT 'customer_ref, order_ts', count(*) FILTER (WHERE n > 1), sum(n) FROM k4
  UNION ALL SELECT 'coalesce(customer_ref, ''?''), order_id', count(*) FILTER (WHERE n > 1), sum(n) FROM k5)
SELECT key_columns, CASE WHEN d = 0 THEN 'OK' ELSE 'KO' END AS result, CAST(d AS BIGINT) AS duplicate_keys,
       CAST(coalesce(t, 0) AS BIGINT) AS total_rows
FROM a
