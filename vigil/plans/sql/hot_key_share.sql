-- Customers holding more than 5% of all landed rows.
WITH tot AS (SELECT count(*) AS t FROM landed_orders),
c AS (SELECT customer_ref, count(*) AS n FROM landed_orders WHERE customer_ref IS NOT NULL GROUP BY 1)
SELECT customer_ref, CAST(n AS BIGINT) AS n_rows, n / t AS share FROM c, tot WHERE n > 0.05 * t
