-- (batch_id, order_id) pairs on more than one landed row.
SELECT batch_id, order_id, CAST(count(*) AS BIGINT) AS n FROM landed_orders GROUP BY batch_id, order_id HAVING count(*) > 1
