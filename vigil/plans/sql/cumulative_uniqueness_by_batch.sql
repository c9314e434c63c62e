-- Uniqueness of order_id over all rows of batches up to each batch (brute force).
WITH b AS (SELECT DISTINCT batch_id FROM landed_orders),
c AS (SELECT b.batch_id, l.order_id, count(*) AS n
      FROM b JOIN landed_orders l ON l.batch_id <= b.batch_id GROUP BY b.batch_id, l.order_id),
a AS (SELECT batch_id, count(*) FILTER (WHERE n > 1) AS d, sum(n) AS t FROM c GROUP BY batch_id)
SELECT batch_id, CASE WHEN d = 0 THEN 'OK' ELSE 'KO' END AS result,
       CAST(d AS BIGINT) AS duplicate_keys,
       CAST(d - coalesce(lag(d) OVER (ORDER BY batch_id), 0) AS BIGINT) AS new_duplicate_keys,
       CAST(t AS BIGINT) AS total_rows
FROM a
