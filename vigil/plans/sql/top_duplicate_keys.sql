-- The twenty most repeated order ids.
SELECT CAST(row_number() OVER (ORDER BY n DESC, order_id) AS INTEGER) AS rank, order_id, n FROM (
  SELECT order_id, CAST(count(*) AS BIGINT) AS n FROM landed_orders GROUP BY order_id HAVING count(*) > 1
  ORDER BY n DESC, order_id LIMIT 20)
