-- Counts added, removed or changed between consecutive catalogue snapshots.
WITH e AS (
  SELECT run_id, product_id, outlet_id, c FROM (
    SELECT i.run_id, i.id AS product_id, i.e.outlet_id, try_cast(i.e.count AS DECIMAL(18,5)) AS c, i.k
    FROM (
      SELECT x.run_id, x.id, unnest(x.inventory) AS e, unnest(range(len(x.inventory))) AS k
      FROM (SELECT * FROM raw_products WHERE id IS NOT NULL AND length(id) <= 100
            QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) = 1) x
    ) i
  )
  WHERE outlet_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY run_id, product_id, outlet_id ORDER BY k) = 1
),
runs AS (
  SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS prev_run
  FROM (SELECT DISTINCT run_id FROM raw_products WHERE id IS NOT NULL AND length(id) <= 100)
),
later AS (SELECT r.run_id, e.product_id, e.outlet_id, e.c FROM runs r JOIN e ON e.run_id = r.run_id WHERE r.prev_run IS NOT NULL),
earlier AS (SELECT r.run_id, e.product_id, e.outlet_id, e.c FROM runs r JOIN e ON e.run_id = r.prev_run)
SELECT coalesce(n.product_id, o.product_id) AS product_id, coalesce(n.outlet_id, o.outlet_id) AS outlet_id,
       coalesce(n.run_id, o.run_id) AS run_id,
       CASE WHEN o.product_id IS NULL THEN 'added' WHEN n.product_id IS NULL THEN 'removed' ELSE 'changed' END AS kind,
       o.c AS old_count, n.c AS new_count
FROM later n
FULL OUTER JOIN earlier o ON n.run_id = o.run_id AND n.product_id = o.product_id AND n.outlet_id = o.outlet_id
WHERE n.product_id IS NULL OR o.product_id IS NULL OR n.c IS DISTINCT FROM o.c
