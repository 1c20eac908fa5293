-- Shared definitions of the reference SQL (DuckDB dialect).  Every landed
-- table is a view of its own name.  Each block restates one table of the
-- pipeline from the landed rows, written plainly so that it shares no
-- logic with the DataFrame plans it checks.

-- Stored sales: the last arrival (run, page, pos) of every accepted id.
sales_stored AS (
  SELECT * FROM raw_register_sales
  WHERE id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1
),

-- Stored products: first arrival per accepted id in the latest run, stamped.
products_stored AS (
  SELECT *, fetched_at AT TIME ZONE 'UTC' AS asof_time FROM raw_products
  WHERE run_id = (SELECT max(run_id) FROM raw_products) AND id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1
),

-- Stored stock movements: first arrival per accepted id in the latest run.
movements_stored AS (
  SELECT * FROM raw_stock_movements
  WHERE run_id = (SELECT max(run_id) FROM raw_stock_movements) AND id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1
),

-- Stored suppliers: last arrival per accepted id in the latest run.
suppliers_stored AS (
  SELECT * FROM raw_suppliers
  WHERE run_id = (SELECT max(run_id) FROM raw_suppliers) AND id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page DESC, pos DESC) = 1
),

-- Insert-only registers: each id's last arrival within its first run.
registers_dim AS (
  SELECT id AS register_id, name, outlet_id FROM raw_registers
  WHERE id IS NOT NULL AND length(id) <= 100
  QUALIFY run_id = min(run_id) OVER (PARTITION BY id)
      AND row_number() OVER (PARTITION BY id, run_id ORDER BY page DESC, pos DESC) = 1
),

-- Insert-only outlets, the same way.
outlets_dim AS (
  SELECT id AS outlet_id, name AS location, physical_city, physical_address1, physical_address2,
         physical_postcode, physical_state
  FROM raw_outlets
  WHERE id IS NOT NULL AND length(id) <= 100
  QUALIFY run_id = min(run_id) OVER (PARTITION BY id)
      AND row_number() OVER (PARTITION BY id, run_id ORDER BY page DESC, pos DESC) = 1
),

-- Sales lines: one row per element of register_sale_products.
sales_lines AS (
  SELECT
    s.id AS order_id,
    s.l.id AS row_id,
    CASE WHEN s.register_id = 'e5fc99d9-13da-2fff-8000-9a944655ff13'
              AND ends_with(s.register_sale_payments[1].label, 'Online')
         THEN '80de8597-c6ea-2fff-8000-71e52358c1e2' ELSE s.register_id END AS register_id,
    s.register_id AS old_register_id,
    s.customer_id,
    CASE WHEN s.customer.contact.email IS NULL THEN NULL
         WHEN length(s.customer.contact.email) = 0 THEN coalesce(s.clean_name, '') || '@NOMAIL'
         ELSE lower(s.customer.contact.email) END AS contact_email,
    s.clean_name AS customer_name,
    try_cast(s.sale_date AS TIMESTAMP) AS sale_date,
    try_cast(s.created_at AS TIMESTAMP) AS created_at,
    try_cast(s.total_price AS DECIMAL(18,5)) AS order_total_price,
    try_cast(s.total_cost AS DECIMAL(18,5)) AS order_total_cost,
    try_cast(s.total_tax AS DECIMAL(18,5)) AS order_total_tax,
    s.tax_name AS order_tax_name,
    s.status AS order_status,
    s.invoice_number,
    s.return_for AS order_return_for,
    try_cast(s.totals.total_payment AS DECIMAL(18,5)) AS order_total_payment,
    s.register_sale_payments[1].name AS payment_type,
    s.register_sale_payments[1].label AS payment_label,
    CASE WHEN ends_with(s.register_sale_payments[1].label, 'Online') THEN 'eComm' ELSE 'B&M' END AS store_type,
    s.l.product_id,
    try_cast(s.l.sequence AS INTEGER) AS line_item_sequence,
    CASE WHEN s.l.product_id = 'c457b643-97a2-5fff-8000-60c0eb0a5980'
         THEN CAST(try_cast(s.l.quantity AS DECIMAL(18,5)) * 0.0015625 AS DECIMAL(26,12))
         ELSE CAST(try_cast(s.l.quantity AS DECIMAL(18,5)) AS DECIMAL(26,12)) END AS quantity,
    try_cast(s.l.price AS DECIMAL(18,5)) AS price,
    try_cast(s.l.cost AS DECIMAL(18,5)) AS cost,
    try_cast(s.l.discount AS DECIMAL(18,5)) AS discount,
    try_cast(s.l.loyalty_value AS DECIMAL(18,5)) AS loyalty_value,
    try_cast(s.l.tax AS DECIMAL(18,5)) AS tax,
    s.l.tax_id,
    s.l.tax_name,
    try_cast(s.l.tax_rate AS DECIMAL(18,5)) AS tax_rate,
    try_cast(s.l.tax_total AS DECIMAL(18,5)) AS tax_total,
    try_cast(s.l.price_total AS DECIMAL(18,5)) AS price_total,
    s.l.display_retail_price_tax_inclusive,
    s.l.status AS line_status
  FROM (
    SELECT x.*, unnest(x.register_sale_products) AS l,
      CASE WHEN x.customer_name IS NULL THEN NULL ELSE array_to_string(list_transform(
        regexp_extract_all(lower(regexp_replace(x.customer_name, '\s+', ' ', 'g')),
                           '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
        lambda p: CASE WHEN regexp_matches(p, '^[\p{L}\p{N}]') THEN upper(p[1]) || p[2:] ELSE p END), '') END
        AS clean_name
    FROM sales_stored x
  ) s
),

-- Lines at a known register, with the register's outlet.
lines_at_outlet AS (
  SELECT l.*, r.outlet_id AS register_outlet_id
  FROM sales_lines l JOIN registers_dim r ON l.register_id = r.register_id
),

-- Movement lines: one row per element of products.
movement_lines AS (
  SELECT m.id AS sm_id, m.name, m.type, m.outlet_id, m.source_outlet_id, m.supplier_id,
         try_cast(m.received_at AS TIMESTAMP) AS received_at,
         try_cast(m.created_at AS TIMESTAMP) AS created_at,
         m.status, m.p.product_id, m.p.name AS product_name,
         try_cast(m.p.count AS DECIMAL(18,5)) AS count,
         try_cast(m.p.received AS DECIMAL(18,5)) AS received,
         try_cast(m.p.cost AS DECIMAL(18,5)) AS cost
  FROM (SELECT x.*, unnest(x.products) AS p FROM movements_stored x) m
),

-- Inventory rows of the stored catalogue.
inventory_snapshot AS (
  SELECT i.id AS product_id, i.e.outlet_id, try_cast(i.e.count AS DECIMAL(18,5)) AS ats,
         i.e.reorder_point, i.e.restock_level, i.asof_time
  FROM (SELECT x.*, unnest(x.inventory) AS e FROM products_stored x) i
),

-- Every catalogue run reduced like the stored catalogue, as inventory rows.
snapshot_rows AS (
  SELECT i.run_id, i.id AS product_id, i.e.outlet_id, try_cast(i.e.count AS DECIMAL(18,5)) AS ats,
         i.e.reorder_point, i.e.restock_level, i.fetched_at AT TIME ZONE 'UTC' AS asof_time
  FROM (
    SELECT x.*, unnest(x.inventory) AS e FROM (
      SELECT * FROM raw_products WHERE id IS NOT NULL AND length(id) <= 100
      QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) = 1
    ) x
  ) i
),

-- Per product and outlet, its snapshots numbered in run order, rows kept as lists.
log_input AS (
  SELECT product_id, outlet_id, run_id,
         row_number() OVER (PARTITION BY product_id, outlet_id ORDER BY run_id) AS n,
         rows
  FROM (
    SELECT product_id, outlet_id, run_id,
           list(struct_pack(ats := ats, reorder_point := reorder_point,
                            restock_level := restock_level, asof_time := asof_time)) AS rows
    FROM snapshot_rows WHERE outlet_id IS NOT NULL
    GROUP BY product_id, outlet_id, run_id
  )
),

-- Fold of the change-log rule: a row is logged unless its count is among
-- the counts logged at the key's latest logged time.
log_walk(product_id, outlet_id, n, added, latest) AS (
  SELECT product_id, outlet_id, n, rows,
         list_filter(list_transform(rows, lambda r: r.ats), lambda a: a IS NOT NULL)
  FROM log_input WHERE n = 1
  UNION ALL
  SELECT i.product_id, i.outlet_id, i.n, x.added,
         CASE WHEN len(x.added) > 0
              THEN list_filter(list_transform(x.added, lambda r: r.ats), lambda a: a IS NOT NULL)
              ELSE w.latest END
  FROM log_walk w
  JOIN log_input i ON i.product_id = w.product_id AND i.outlet_id = w.outlet_id AND i.n = w.n + 1
  CROSS JOIN LATERAL (
    SELECT list_filter(i.rows, lambda r: r.ats IS NULL OR NOT list_contains(w.latest, r.ats)) AS added
  ) x
),

inventory_log AS (
  SELECT product_id, outlet_id, r.ats, r.reorder_point, r.restock_level, r.asof_time
  FROM (SELECT product_id, outlet_id, unnest(added) AS r FROM log_walk)
  UNION ALL
  SELECT product_id, outlet_id, ats, reorder_point, restock_level, asof_time
  FROM snapshot_rows WHERE outlet_id IS NULL
),

hourly_sales AS (
  SELECT register_outlet_id AS outlet_id, product_id, date_trunc('hour', sale_date) AS hour,
         CAST(-sum(quantity) AS DECIMAL(26,12)) AS units
  FROM lines_at_outlet
  GROUP BY ALL
),

movement_history AS (
  SELECT outlet_id, status, product_id,
         CASE WHEN status = 'RECEIVED' THEN received_at ELSE created_at END AS received_at,
         CAST(received AS DECIMAL(26,12)) AS units
  FROM movement_lines WHERE status IN ('RECEIVED', 'STOCKTAKE_COMPLETE')
  UNION ALL
  SELECT source_outlet_id, status, product_id, received_at, CAST(-count AS DECIMAL(26,12))
  FROM movement_lines WHERE status = 'RECEIVED' AND type = 'OUTLET'
  UNION ALL
  SELECT outlet_id, 'STOCKTAKE_COMPLETE', product_id, asof_time, CAST(ats AS DECIMAL(26,12))
  FROM inventory_log
  UNION ALL
  SELECT outlet_id, 'SALE', product_id, hour, units FROM hourly_sales
),

ledger_steps AS (
  SELECT outlet_id, status, product_id, received_at, CAST(sum(units) AS DECIMAL(26,12)) AS units
  FROM movement_history GROUP BY ALL
),

ledger_input AS (
  SELECT outlet_id, product_id, status, received_at, units,
         row_number() OVER (PARTITION BY outlet_id, product_id ORDER BY received_at, status) AS n
  FROM ledger_steps
  WHERE product_id IS NOT NULL AND outlet_id IS NOT NULL AND received_at IS NOT NULL
),

-- The ledger replay as a plain fold per key: bal is the latest written balance.
ledger_walk(outlet_id, product_id, n, received_at, new_ats, wrote, bal) AS (
  SELECT outlet_id, product_id, n, received_at, CAST(round(units) AS BIGINT), true,
         CAST(round(units) AS BIGINT)
  FROM ledger_input WHERE n = 1
  UNION ALL
  SELECT i.outlet_id, i.product_id, i.n, i.received_at, x.nv,
         w.bal IS NULL OR (x.nv IS NOT NULL AND x.nv <> w.bal),
         CASE WHEN w.bal IS NULL OR (x.nv IS NOT NULL AND x.nv <> w.bal) THEN x.nv ELSE w.bal END
  FROM ledger_walk w
  JOIN ledger_input i ON i.outlet_id = w.outlet_id AND i.product_id = w.product_id AND i.n = w.n + 1
  CROSS JOIN LATERAL (
    SELECT CASE WHEN i.status IN ('ATS', 'STOCKTAKE_COMPLETE') THEN CAST(round(i.units) AS BIGINT)
                ELSE CAST(round(coalesce(w.bal, 0) + i.units) AS BIGINT) END AS nv
  ) x
),

ats_ledger AS (
  SELECT outlet_id, product_id, new_ats AS ats, received_at AS asof_time
  FROM ledger_walk WHERE wrote
  QUALIFY n = max(n) OVER (PARTITION BY outlet_id, product_id, received_at)
  UNION ALL
  SELECT outlet_id, product_id, CAST(round(units) AS BIGINT), received_at
  FROM ledger_steps
  WHERE product_id IS NOT NULL AND (outlet_id IS NULL OR received_at IS NULL)
)
