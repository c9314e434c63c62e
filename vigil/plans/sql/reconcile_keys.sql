-- order_id values present in only one of source_orders and landed_orders.
WITH s AS (SELECT DISTINCT order_id FROM source_orders),
     t AS (SELECT DISTINCT order_id FROM landed_orders)
SELECT 0 AS iteration, order_id, 'source_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT 0, order_id, 'target_only' FROM (SELECT * FROM t EXCEPT SELECT * FROM s)
