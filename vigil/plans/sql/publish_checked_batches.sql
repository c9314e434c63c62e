-- Rows of the batches that succeeded and landed the reported number of rows.
WITH landed AS (SELECT batch_id, count(*) AS n FROM landed_orders GROUP BY batch_id),
passed AS (
  SELECT DISTINCT b.batch_id FROM load_batches b JOIN landed l ON b.batch_id = l.batch_id
  WHERE upper(trim(status, E' \t\n\r\f\v')) = 'SUCCEEDED' AND reported_rows > 0
    AND round(abs(reported_rows - n)::DOUBLE / reported_rows, 12) <= 0.01)
SELECT DISTINCT * FROM landed_orders WHERE batch_id IN (SELECT batch_id FROM passed)
