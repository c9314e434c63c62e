-- Four freshness cases on events.ts with the clock at 2024-01-31 00:00.
WITH c AS (
  SELECT 'F1' AS check_id, 3 AS sla, max(ts) AS m, count(*) AS n FROM events
  UNION ALL SELECT 'F2', 2, max(ts), count(*) FROM events
  UNION ALL SELECT 'F3', 30, max(ts), count(*) FROM events WHERE event_type = 'error'
  UNION ALL SELECT 'F4', 60, max(ts), count(*) FROM events WHERE event_type = 'none')
SELECT check_id, CASE WHEN m >= TIMESTAMP '2024-01-31 00:00:00' - sla * INTERVAL 1 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       m AS max_date, CAST(n AS BIGINT) AS total_rows
FROM c
