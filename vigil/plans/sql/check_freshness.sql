-- Freshness of landed_orders.loaded_at, SLA 60 minutes, clock 2024-02-01 UTC.
SELECT CASE WHEN max(loaded_at) >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 60 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       max(loaded_at) AS max_date,
       CAST(60 AS BIGINT) AS sla_minutes,
       CAST(count(*) AS BIGINT) AS total_rows
FROM landed_orders
