-- Reported against landed rows per load batch, tolerance 0.01.
WITH b AS (SELECT DISTINCT batch_id, status, reported_rows FROM load_batches),
l AS (SELECT batch_id, count(*) AS n FROM landed_orders GROUP BY batch_id),
j AS (SELECT b.batch_id, b.status, b.reported_rows, CAST(coalesce(l.n, 0) AS BIGINT) AS landed_rows
      FROM b LEFT JOIN l ON l.batch_id = b.batch_id),
d AS (SELECT *, CASE WHEN reported_rows IS NULL THEN NULL
                     WHEN reported_rows = 0 AND landed_rows = 0 THEN 0.0
                     WHEN reported_rows = 0 OR landed_rows = 0 THEN 1.0
                     ELSE round(abs(reported_rows - landed_rows) / abs(reported_rows), 12) END AS rel_diff FROM j)
SELECT batch_id, status, reported_rows, landed_rows, rel_diff,
       CASE WHEN rel_diff > 0.01 THEN 'KO' WHEN rel_diff IS NOT NULL THEN 'OK' END AS result
FROM d
