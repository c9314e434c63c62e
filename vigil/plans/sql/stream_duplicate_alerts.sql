-- Order ids with at least two landed rows: second smallest load time and final row count.
SELECT order_id, loaded_at AS second_loaded_at, CAST(n AS BIGINT) AS n FROM (
  SELECT order_id, loaded_at, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at) AS rn,
         count(*) OVER (PARTITION BY order_id) AS n
  FROM landed_orders)
WHERE rn = 2
