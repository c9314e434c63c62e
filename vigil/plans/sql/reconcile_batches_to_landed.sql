-- batch_id values on only one side of the audit log and the landed rows.
WITH s AS (SELECT DISTINCT batch_id FROM load_batches),
     t AS (SELECT DISTINCT batch_id FROM landed_orders)
SELECT 0 AS iteration, batch_id, 'source_only' AS side FROM (SELECT * FROM s EXCEPT SELECT * FROM t)
UNION ALL
SELECT 0, batch_id, 'target_only' FROM (SELECT * FROM t EXCEPT SELECT * FROM s)
