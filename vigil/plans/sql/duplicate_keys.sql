-- order_id values landed on more than one row.
SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM landed_orders GROUP BY order_id HAVING count(*) > 1
