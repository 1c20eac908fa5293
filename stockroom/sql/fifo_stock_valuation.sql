-- Stock at each month's end, valued at the newest deliveries that cover it.
WITH ends AS (SELECT unnest([DATE '2026-03-31', DATE '2026-04-30', DATE '2026-05-31']) AS day),
balances AS (
  SELECT e.day, l.outlet_id, l.product_id, coalesce(arg_max_null(l.ats, l.asof_time), 0) AS ats
  FROM ats_ledger l JOIN ends e ON l.asof_time < CAST(e.day + 1 AS TIMESTAMP)
  WHERE l.outlet_id IS NOT NULL AND l.product_id IS NOT NULL GROUP BY ALL
),
on_hand AS (SELECT day, product_id, sum(ats) AS on_hand FROM balances GROUP BY ALL HAVING sum(ats) > 0),
deliveries AS (
  SELECT product_id, received_at, sum(received) AS units,
    sum(CAST(received AS DOUBLE) * CAST(cost AS DOUBLE)) / sum(CAST(received AS DOUBLE)) AS cost
  FROM movement_lines
  WHERE type = 'SUPPLIER' AND status = 'RECEIVED' AND received > 0 AND cost IS NOT NULL AND received_at IS NOT NULL
  GROUP BY ALL
),
ranked AS (
  SELECT o.*, d.units, d.cost,
    sum(d.units) OVER (PARTITION BY o.day, o.product_id ORDER BY d.received_at DESC) - d.units AS newer
  FROM on_hand o LEFT JOIN deliveries d
    ON o.product_id = d.product_id AND d.received_at < CAST(o.day + 1 AS TIMESTAMP)
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month, product_id, CAST(on_hand AS BIGINT) AS on_hand,
  coalesce(sum(CAST(greatest(least(units, on_hand - newer), 0) AS DOUBLE) * cost), 0) AS value,
  CAST(on_hand - coalesce(sum(greatest(least(units, on_hand - newer), 0)), 0) AS DECIMAL(28,5)) AS uncosted_units
FROM ranked GROUP BY day, product_id, on_hand
