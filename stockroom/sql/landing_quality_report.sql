-- Landing quality per entity and run.
SELECT * FROM (
  SELECT 'raw_register_sales' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_register_sales GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_register_sales) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_register_sales) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_products' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_products GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_products) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_products) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_stock_movements' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_stock_movements GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_stock_movements) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_stock_movements) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_suppliers' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_suppliers GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_suppliers) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_suppliers) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_outlets' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_outlets GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_outlets) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_outlets) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_registers' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_registers GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_registers) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_registers) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_customers' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_customers GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_customers) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_customers) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
  UNION ALL
  SELECT 'raw_consignments' AS entity, a.run_id, a.rows, a.rows - b.places AS copies, b.null_ids, b.long_ids, coalesce(c.repeated_ids, 0) AS repeated_ids, a.pages
    FROM (SELECT run_id, count(*) AS rows, count(DISTINCT page) AS pages FROM raw_consignments GROUP BY run_id) a
    JOIN (SELECT run_id, count(*) AS places, count(*) FILTER (WHERE id IS NULL) AS null_ids, count(*) FILTER (WHERE length(id) > 100) AS long_ids
          FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_consignments) GROUP BY run_id) b USING (run_id)
    LEFT JOIN (SELECT run_id, count(*) AS repeated_ids FROM (SELECT run_id, id FROM (SELECT DISTINCT ON (run_id, page, pos) run_id, page, pos, id FROM raw_consignments) WHERE id IS NOT NULL GROUP BY run_id, id HAVING count(*) > 1) GROUP BY run_id) c USING (run_id)
)
