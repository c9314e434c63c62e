-- Four uniqueness cases on the shared tables.
WITH u1 AS (SELECT count(*) AS n FROM orders GROUP BY o_orderkey),
u2 AS (SELECT count(*) AS n FROM lineitem GROUP BY l_orderkey, l_linenumber),
u3 AS (SELECT count(*) AS n FROM documents GROUP BY text),
u4 AS (SELECT count(*) AS n FROM events GROUP BY user_id, event_type),
a AS (
  SELECT 'U1' AS check_id, count(*) FILTER (WHERE n > 1) AS d, sum(n) AS t FROM u1
  UNION ALL SELECT 'U2', count(*) FILTER (WHERE n > 1), sum(n) FROM u2
  UNION ALL SELECT 'U3', count(*) FILTER (WHERE n > 1), sum(n) FROM u3
  UNION ALL SELECT 'U4', count(*) FILTER (WHERE n > 1), sum(n) FROM u4)
SELECT check_id, CASE WHEN d = 0 THEN 'OK' ELSE 'KO' END AS result, CAST(d AS BIGINT) AS duplicate_keys,
       CAST(coalesce(t, 0) AS BIGINT) AS total_rows
FROM a
