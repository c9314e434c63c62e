-- Freshness of landed_orders.loaded_at under five filters, SLA 60 minutes.
WITH f AS (
  SELECT 'f1' AS filter_id, max(loaded_at) AS m, count(*) AS n FROM landed_orders
  UNION ALL SELECT 'f2', max(loaded_at), count(*) FROM landed_orders WHERE store_code = 'ST-0042'
  UNION ALL SELECT 'f3', max(loaded_at), count(*) FROM landed_orders WHERE status <> 'CANCELLED'
  UNION ALL SELECT 'f4', max(loaded_at), count(*) FROM landed_orders WHERE currency = 'USD'
  UNION ALL SELECT 'f5', max(loaded_at), count(*) FROM landed_orders
            WHERE amount > 500 AND store_code IN ('ST-0001', 'ST-0002', 'ST-0003'))
SELECT filter_id, CASE WHEN m >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 60 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       m AS max_date, CAST(n AS BIGINT) AS total_rows
FROM f
