SELECT batch_id, count(*) AS total_rows,
  count(*) FILTER (NOT (json_valid(payload) AND ltrim(payload) LIKE '{%')) AS invalid_rows,
  count(*) FILTER (NOT (json_valid(payload) AND ltrim(payload) LIKE '{%')) / count(*) AS invalid_share
FROM landed_orders GROUP BY 1
