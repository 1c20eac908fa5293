-- Needs less what transfers bring (restated from their own statement) and what suppliers still owe.
WITH moved AS (
  -- Each overlap of an outlet's need with another's surplus, both laid end to end, greatest first.
  WITH listed AS (
    SELECT product_id, outlet_id, ats, try_cast(reorder_point AS DECIMAL(18,5)) AS reorder_point,
      try_cast(restock_level AS DECIMAL(18,5)) AS level
    FROM inventory_snapshot
    WHERE outlet_id IS NOT NULL AND ats IS NOT NULL AND try_cast(restock_level AS DECIMAL(18,5)) IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY product_id, outlet_id) = 1
  ),
  needs AS (
    SELECT *, level - ats AS n, sum(level - ats) OVER (PARTITION BY product_id ORDER BY level - ats DESC, outlet_id) AS upto
    FROM listed WHERE ats <= reorder_point AND level > ats
  ),
  surpluses AS (
    SELECT *, ats - level AS n, sum(ats - level) OVER (PARTITION BY product_id ORDER BY ats - level DESC, outlet_id) AS upto
    FROM listed WHERE ats > level
  )
  SELECT s.product_id, s.outlet_id AS from_outlet_id, d.outlet_id AS to_outlet_id,
    CAST(least(d.upto, s.upto) - greatest(d.upto - d.n, s.upto - s.n) AS DECIMAL(18,5)) AS units
  FROM needs d JOIN surpluses s ON d.product_id = s.product_id
    AND least(d.upto, s.upto) > greatest(d.upto - d.n, s.upto - s.n)
),
short AS (
  SELECT product_id, outlet_id, try_cast(restock_level AS DECIMAL(18,5)) - ats AS need
  FROM inventory_snapshot
  WHERE outlet_id IS NOT NULL AND ats IS NOT NULL AND try_cast(restock_level AS DECIMAL(18,5)) IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY product_id, outlet_id) = 1 AND ats <= try_cast(reorder_point AS DECIMAL(18,5))
),
covered AS (
  SELECT s.outlet_id, s.product_id, s.need,
    coalesce((SELECT sum(m.units) FROM moved m WHERE m.to_outlet_id = s.outlet_id AND m.product_id = s.product_id), 0) AS transferred,
    coalesce((SELECT sum(o.count) FROM movement_lines o WHERE o.outlet_id = s.outlet_id AND o.product_id = s.product_id
              AND o.type = 'SUPPLIER' AND o.status IN ('OPEN', 'SENT') AND o.count > 0), 0) AS on_order
  FROM short s
)
SELECT c.outlet_id, c.product_id, p.supplier_name, c.need, c.transferred, c.on_order, c.need - c.transferred - c.on_order AS units
FROM covered c LEFT JOIN products_stored p ON p.id = c.product_id
WHERE c.need - c.transferred - c.on_order > 0
