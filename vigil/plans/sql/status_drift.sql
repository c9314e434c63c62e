WITH latest AS (
  SELECT order_id, status FROM landed_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) = 1)
SELECT s.store_code, CAST(s.created_at AS DATE) AS day, count(*) AS n_orders,
  count(*) FILTER (upper(trim(l.status, chr(9) || chr(10) || chr(13) || ' ')) IS DISTINCT FROM upper(trim(s.status, chr(9) || chr(10) || chr(13) || ' '))) AS n_drifted
FROM source_orders s JOIN latest l USING (order_id) GROUP BY 1, 2
