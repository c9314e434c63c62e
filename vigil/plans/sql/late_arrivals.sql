-- Rows landed more than 24 hours after their order time, per UTC order day.
SELECT CAST(order_ts AS DATE) AS day,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(order_ts) > 86400000000) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(order_ts) > 86400000000) / count(*) AS late_share,
       max((epoch_us(loaded_at) - epoch_us(order_ts)) / 60000000.0) AS max_delay_minutes
FROM landed_orders WHERE order_ts IS NOT NULL GROUP BY 1
