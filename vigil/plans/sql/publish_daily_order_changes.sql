-- Changes of the current orders from each load day to the next.
WITH days AS (
  SELECT * FROM (SELECT *, (loaded_at AT TIME ZONE 'UTC')::DATE AS day,
                        row_number() OVER (PARTITION BY order_id, (loaded_at AT TIME ZONE 'UTC')::DATE ORDER BY loaded_at DESC, row_id DESC) AS rn FROM landed_orders)
  WHERE rn = 1),
v AS (SELECT day, order_id, {'customer_ref': customer_ref, 'store_code': store_code, 'status': status, 'amount': amount,
                             'currency': currency, 'order_ts': order_ts, 'payload': payload} AS new FROM days),
o AS (SELECT *, lag(new) OVER (PARTITION BY order_id ORDER BY day) AS old FROM v),
c AS (SELECT * FROM o WHERE old IS NULL OR old IS DISTINCT FROM new),
i AS (SELECT day, order_id, new AS image, 'INSERT' AS action, old IS NOT NULL AS is_update FROM c
      UNION ALL SELECT day, order_id, old, 'DELETE', true FROM c WHERE old IS NOT NULL)
SELECT day, order_id, image.customer_ref, image.store_code, image.status, image.amount, image.currency, image.order_ts, image.payload, action, is_update FROM i
