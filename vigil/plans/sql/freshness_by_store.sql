-- Load freshness of landed_orders per store, SLA 60 minutes.
SELECT store_code, CASE WHEN max(loaded_at) >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 60 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       max(loaded_at) AS max_date, CAST(count(*) AS BIGINT) AS total_rows
FROM landed_orders GROUP BY store_code
