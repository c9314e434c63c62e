-- Each batch's order ids, those of lower batches, and those on several rows.
WITH k AS (SELECT batch_id, order_id, count(*) AS n, min(batch_id) OVER (PARTITION BY order_id) AS first FROM landed_orders GROUP BY batch_id, order_id)
SELECT batch_id, CASE WHEN bool_or(first < batch_id OR n > 1) THEN 'KO' ELSE 'OK' END AS result,
       count(*) AS n_keys, count(*) FILTER (first < batch_id) AS n_known, count(*) FILTER (n > 1) AS n_repeated
FROM k GROUP BY batch_id
