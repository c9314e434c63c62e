-- Key reconciliation of orders against lineitem and documents against labels.
WITH ol_s AS (SELECT count(*) AS n FROM (SELECT o_orderkey FROM orders EXCEPT SELECT l_orderkey FROM lineitem)),
ol_t AS (SELECT count(*) AS n FROM (SELECT l_orderkey FROM lineitem EXCEPT SELECT o_orderkey FROM orders)),
dl_s AS (SELECT count(*) AS n FROM (SELECT doc_id FROM documents EXCEPT SELECT doc_id FROM labels)),
dl_t AS (SELECT count(*) AS n FROM (SELECT doc_id FROM labels EXCEPT SELECT doc_id FROM documents))
SELECT 'orders_lineitem' AS pair, CASE WHEN ol_s.n > 0 OR ol_t.n > 0 THEN 'KO' ELSE 'OK' END AS result,
       CAST(ol_s.n AS BIGINT) AS source_only, CAST(ol_t.n AS BIGINT) AS target_only FROM ol_s, ol_t
UNION ALL
SELECT 'documents_labels', CASE WHEN dl_s.n > 0 OR dl_t.n > 0 THEN 'KO' ELSE 'OK' END,
       CAST(dl_s.n AS BIGINT), CAST(dl_t.n AS BIGINT) FROM dl_s, dl_t
