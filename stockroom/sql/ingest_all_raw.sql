-- Rows read, rejected and stored per entity by the raw loads.
SELECT 'raw_register_sales' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_register_sales)) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_register_sales)) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_register_sales WHERE id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_products' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_products WHERE run_id = (SELECT max(run_id) FROM raw_products))) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 OR row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_products WHERE run_id = (SELECT max(run_id) FROM raw_products))) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_products WHERE run_id = (SELECT max(run_id) FROM raw_products) AND id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_stock_movements' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_stock_movements WHERE run_id = (SELECT max(run_id) FROM raw_stock_movements))) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 OR row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_stock_movements WHERE run_id = (SELECT max(run_id) FROM raw_stock_movements))) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_stock_movements WHERE run_id = (SELECT max(run_id) FROM raw_stock_movements) AND id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_suppliers' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_suppliers WHERE run_id = (SELECT max(run_id) FROM raw_suppliers))) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_suppliers WHERE run_id = (SELECT max(run_id) FROM raw_suppliers))) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_suppliers WHERE run_id = (SELECT max(run_id) FROM raw_suppliers) AND id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_outlets' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_outlets)) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_outlets)) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_outlets WHERE id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_registers' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_registers)) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_registers)) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_registers WHERE id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_customers' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_customers WHERE run_id = (SELECT max(run_id) FROM raw_customers))) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 OR row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_customers WHERE run_id = (SELECT max(run_id) FROM raw_customers))) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_customers WHERE run_id = (SELECT max(run_id) FROM raw_customers) AND id IS NOT NULL AND length(id) <= 100) AS stored
UNION ALL
SELECT 'raw_consignments' AS entity,
    (SELECT count(*) FROM (SELECT DISTINCT run_id, page, pos FROM raw_consignments WHERE run_id = (SELECT max(run_id) FROM raw_consignments))) AS rows_read,
    (SELECT count(*) FROM (SELECT id IS NULL OR length(id) > 100 OR row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) > 1 AS bad
                           FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos FROM raw_consignments WHERE run_id = (SELECT max(run_id) FROM raw_consignments))) WHERE bad) AS rejected,
    (SELECT count(DISTINCT id) FROM raw_consignments WHERE run_id = (SELECT max(run_id) FROM raw_consignments) AND id IS NOT NULL AND length(id) <= 100) AS stored
