-- Latest landed version of each order with the number of its rows.
SELECT * EXCLUDE (rn, n_rows), n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) AS rn,
         count(*) OVER (PARTITION BY order_id) AS n_rows FROM landed_orders)
WHERE rn = 1
