-- Uniqueness of order_id in landed_orders: repeated key values and rows checked.
WITH k AS (SELECT order_id, count(*) AS n FROM landed_orders GROUP BY order_id)
SELECT CASE WHEN count(*) FILTER (WHERE n > 1) = 0 THEN 'OK' ELSE 'KO' END AS result,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       'order_id' AS key_columns,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows
FROM k
