-- Orders that are missing or changed, per range of 100 ids.
WITH latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) AS rn FROM landed_orders) WHERE rn = 1),
c AS (
  SELECT floor(coalesce(s.order_id, l.order_id) / 100)::BIGINT * 100 AS range_start, l.order_id IS NULL AS source_only, s.order_id IS NULL AS target_only,
    s.order_id IS NOT NULL AND l.order_id IS NOT NULL
      AND (s.customer_ref IS DISTINCT FROM l.customer_ref OR s.store_code IS DISTINCT FROM l.store_code OR s.amount IS DISTINCT FROM l.amount) AS changed
  FROM source_orders s FULL JOIN latest l ON s.order_id = l.order_id)
SELECT range_start, count(*) FILTER (source_only) AS source_only, count(*) FILTER (target_only) AS target_only, count(*) FILTER (changed) AS changed
FROM c GROUP BY range_start HAVING bool_or(source_only OR target_only OR changed)
