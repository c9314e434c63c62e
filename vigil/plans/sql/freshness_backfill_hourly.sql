-- Hourly freshness of landed_orders during January 2024, rows loaded by each hour only.
WITH h AS (SELECT range AS as_of FROM range(TIMESTAMPTZ '2024-01-01 01:00:00+00', TIMESTAMPTZ '2024-02-01 00:00:01+00', INTERVAL 1 HOUR)),
a AS (SELECT h.as_of, max(l.loaded_at) AS max_date, count(l.loaded_at) AS total_rows
      FROM h LEFT JOIN landed_orders l ON l.loaded_at <= h.as_of GROUP BY h.as_of)
SELECT as_of, CASE WHEN max_date >= as_of - INTERVAL 60 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       max_date, CAST(total_rows AS BIGINT) AS total_rows
FROM a
