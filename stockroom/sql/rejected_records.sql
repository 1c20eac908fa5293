-- Landed rows the raw loads refuse, with the reason.
SELECT * FROM (
  SELECT 'raw_register_sales' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_register_sales)
  UNION ALL
  SELECT 'raw_products' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id'
         WHEN row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 THEN 'duplicate_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_products WHERE run_id = (SELECT max(run_id) FROM raw_products))
  UNION ALL
  SELECT 'raw_stock_movements' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id'
         WHEN row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 THEN 'duplicate_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_stock_movements WHERE run_id = (SELECT max(run_id) FROM raw_stock_movements))
  UNION ALL
  SELECT 'raw_suppliers' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_suppliers WHERE run_id = (SELECT max(run_id) FROM raw_suppliers))
  UNION ALL
  SELECT 'raw_outlets' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_outlets)
  UNION ALL
  SELECT 'raw_registers' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_registers)
  UNION ALL
  SELECT 'raw_customers' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id'
         WHEN row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 THEN 'duplicate_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_customers WHERE run_id = (SELECT max(run_id) FROM raw_customers))
  UNION ALL
  SELECT 'raw_consignments' AS entity, id, run_id, page, pos,
    CASE WHEN id IS NULL THEN 'null_id' WHEN length(id) > 100 THEN 'long_id'
         WHEN row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 THEN 'duplicate_id' END AS reason
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_consignments WHERE run_id = (SELECT max(run_id) FROM raw_consignments))
) WHERE reason IS NOT NULL
