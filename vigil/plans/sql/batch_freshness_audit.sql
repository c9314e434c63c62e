-- Freshness of succeeded batches (daily SLA) and uniqueness of batch ids in the audit log.
WITH f AS (SELECT max(finished_at) AS m, count(*) AS n FROM load_batches WHERE status = 'SUCCEEDED'),
k AS (SELECT batch_id, count(*) AS n FROM load_batches GROUP BY batch_id),
u AS (SELECT count(*) FILTER (WHERE n > 1) AS d, sum(n) AS t FROM k)
SELECT 'FRESHNESS' AS "check", CASE WHEN m >= TIMESTAMPTZ '2024-02-01 00:00:00+00' - INTERVAL 1440 MINUTE THEN 'OK' ELSE 'KO' END AS result,
       m AS max_date, CAST(NULL AS BIGINT) AS duplicate_keys, CAST(n AS BIGINT) AS total_rows FROM f
UNION ALL
SELECT 'UNIQUENESS', CASE WHEN d = 0 THEN 'OK' ELSE 'KO' END, CAST(NULL AS TIMESTAMPTZ), CAST(d AS BIGINT), CAST(coalesce(t, 0) AS BIGINT) FROM u
