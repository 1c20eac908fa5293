-- Customers linked through shared email or phone keys, transitively.
WITH RECURSIVE c AS (
  SELECT k.id, nullif(lower(trim(d.email)), '') AS ek,
    CASE WHEN length(regexp_replace(coalesce(d.phone, ''), '[^0-9]', '', 'g')) >= 7 THEN regexp_replace(d.phone, '[^0-9]', '', 'g') END AS pk
  FROM (SELECT * FROM raw_customers WHERE run_id = (SELECT max(run_id) FROM raw_customers) AND id IS NOT NULL AND length(id) <= 100
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1) k,
  LATERAL (SELECT k.email, k.phone) d
), e AS (
  SELECT a.id AS x, b.id AS y FROM c a JOIN c b ON a.ek = b.ek
  UNION SELECT a.id, b.id FROM c a JOIN c b ON a.pk = b.pk
  UNION SELECT id, id FROM c
), reach(x, y) AS (
  SELECT x, y FROM e
  UNION SELECT r.x, e.y FROM reach r JOIN e ON r.y = e.x
), cl AS (SELECT x AS customer_id, min(y COLLATE "binary") AS cluster_id FROM reach GROUP BY x)
SELECT customer_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cl
