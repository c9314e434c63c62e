-- Changes turning the latest landed state of each order into the source snapshot.
WITH b AS (
  SELECT order_id, customer_ref, store_code, status, amount, currency FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY loaded_at DESC, row_id DESC) AS rn FROM landed_orders)
  WHERE rn = 1),
a AS (SELECT order_id, customer_ref, store_code, status, amount, currency FROM source_orders),
j AS (SELECT b.order_id AS bk, a.order_id AS ak, b.customer_ref AS bc, b.store_code AS bs, b.status AS bst, b.amount AS ba, b.currency AS bcur,
             a.customer_ref AS ac, a.store_code AS as_, a.status AS ast, a.amount AS aa, a.currency AS acur
      FROM b FULL OUTER JOIN a ON b.order_id IS NOT DISTINCT FROM a.order_id),
c AS (SELECT *, (bc IS DISTINCT FROM ac OR bs IS DISTINCT FROM as_ OR bst IS DISTINCT FROM ast
                 OR ba IS DISTINCT FROM aa OR bcur IS DISTINCT FROM acur) AS changed FROM j)
SELECT ak AS order_id, ac AS customer_ref, as_ AS store_code, ast AS status, aa AS amount, acur AS currency, 'INSERT' AS action, false AS is_update FROM c WHERE bk IS NULL
UNION ALL SELECT bk, bc, bs, bst, ba, bcur, 'DELETE', false FROM c WHERE ak IS NULL
UNION ALL SELECT bk, bc, bs, bst, ba, bcur, 'DELETE', true FROM c WHERE bk IS NOT NULL AND ak IS NOT NULL AND changed
UNION ALL SELECT ak, ac, as_, ast, aa, acur, 'INSERT', true FROM c WHERE bk IS NOT NULL AND ak IS NOT NULL AND changed
