-- Rows on the first pages of each run under the extractor's page caps.
SELECT * FROM (
  SELECT 'raw_register_sales' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_register_sales) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_register_sales) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 50) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_products' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_products) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_products) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 25) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_stock_movements' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_stock_movements) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_stock_movements) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 90) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_suppliers' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_suppliers) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_suppliers) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 5) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_outlets' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_outlets) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_outlets) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 1) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_registers' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_registers) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_registers) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 1) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_customers' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_customers) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_customers) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 420) p USING (run_id, page)
  UNION ALL
  SELECT 'raw_consignments' AS entity, x.run_id, x.page, x.pos, x.id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_consignments) x
    JOIN (SELECT run_id, page FROM (SELECT DISTINCT run_id, page FROM raw_consignments) QUALIFY dense_rank() OVER (PARTITION BY run_id ORDER BY page) <= 420) p USING (run_id, page)
)
