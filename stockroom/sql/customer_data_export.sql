-- Each customer's own record and the sales that name them, without what describes somebody else.
WITH people AS (
  SELECT * FROM raw_customers
  WHERE run_id = (SELECT max(run_id) FROM raw_customers) AND id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1
),
known AS (SELECT * FROM people WHERE id <> '66ae4a2c-ba22-6fff-8000-e7bd734e4145'),
held AS (
  SELECT k.id AS holder, coalesce(s.customer.id <> k.id, false) AS of_other, s.*
  FROM known k JOIN sales_stored s ON s.customer_id = k.id OR s.customer.id = k.id
),
masked AS (
  SELECT * REPLACE (
    CASE WHEN NOT of_other THEN customer_name END AS customer_name,
    CASE WHEN NOT of_other THEN note END AS note,
    CASE WHEN NOT of_other THEN customer END AS customer)
  FROM held
)
SELECT k.id AS customer_id, 'raw_customers' AS entity, k.id AS record_id, to_json(d) AS data, k.email, k.note
FROM known k, LATERAL (SELECT k.* EXCLUDE (id, run_id, page, pos, fetched_at)) d
UNION ALL
SELECT m.holder, 'raw_register_sales', m.id_1, to_json(d), m.customer.email, m.note
FROM (SELECT *, id AS id_1 FROM masked) m, LATERAL (SELECT m.* EXCLUDE (holder, of_other, id, id_1, run_id, page, pos, fetched_at)) d
