-- Landed rows written more than once with all twelve columns equal.
SELECT row_id, CAST(count(*) AS BIGINT) AS copies FROM landed_orders
GROUP BY row_id, order_id, customer_ref, store_code, status, amount, currency, order_ts, loaded_at, batch_id, source_file, payload
HAVING count(*) > 1
