-- Stock at or below its reorder point.
SELECT product_id, outlet_id, ats, try_cast(reorder_point AS DECIMAL(18,5)) AS reorder_point,
  try_cast(restock_level AS DECIMAL(18,5)) AS restock_level,
  CAST(try_cast(restock_level AS DECIMAL(18,5)) - ats AS DECIMAL(18,5)) AS shortfall
FROM inventory_snapshot
WHERE ats IS NOT NULL AND try_cast(reorder_point AS DECIMAL(18,5)) IS NOT NULL
  AND ats <= try_cast(reorder_point AS DECIMAL(18,5))
