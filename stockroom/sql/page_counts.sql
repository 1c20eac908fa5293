-- Records per landed page.
SELECT * FROM (
  SELECT 'raw_register_sales' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_register_sales GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_products' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_products GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_stock_movements' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_stock_movements GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_suppliers' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_suppliers GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_outlets' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_outlets GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_registers' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_registers GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_customers' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_customers GROUP BY run_id, page
  UNION ALL
  SELECT 'raw_consignments' AS entity, run_id, page, count(DISTINCT pos) AS records, min(pos) AS min_pos, max(pos) AS max_pos FROM raw_consignments GROUP BY run_id, page
)
