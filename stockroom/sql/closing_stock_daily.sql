-- Closing balance of every key on every day of the sales period.
WITH keys AS (SELECT DISTINCT outlet_id, product_id FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL),
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 DAY) t(d))
SELECT k.outlet_id, k.product_id, days.day,
  coalesce((SELECT arg_max_null(l.ats, l.asof_time) FROM ats_ledger l
            WHERE l.outlet_id = k.outlet_id AND l.product_id = k.product_id
              AND l.asof_time < CAST(days.day + 1 AS TIMESTAMP)), 0)::BIGINT AS ats
FROM keys k CROSS JOIN days
