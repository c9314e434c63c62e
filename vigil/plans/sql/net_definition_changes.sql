-- Net effect of the change feed per check id.
WITH f AS (SELECT DISTINCT * FROM definition_changes WHERE check_id IS NOT NULL AND action IN ('INSERT', 'DELETE')),
top AS (SELECT check_id, max(seq) AS s, count(DISTINCT seq) AS n FROM f GROUP BY check_id),
w AS (SELECT f.*, row_number() OVER (PARTITION BY f.check_id ORDER BY (f.action = 'INSERT') DESC, f.changed_at DESC, f.check_name DESC) AS rn
      FROM f JOIN top ON f.check_id = top.check_id AND f.seq = top.s)
SELECT w.check_id, w.action AS net_action, w.seq, w.changed_at, CAST(top.n AS BIGINT) AS n_commits,
       CASE WHEN w.action = 'INSERT' THEN w.check_name END AS upserted_name
FROM w JOIN top ON w.check_id = top.check_id WHERE rn = 1
