-- Latest landed version of each order: greatest loaded_at, then row_id.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) AS rn FROM landed_orders)
WHERE rn = 1
