-- Stock on hand with no sale since 2026-04-30.
WITH latest AS (
  SELECT outlet_id, product_id, arg_max_null(ats, asof_time) AS ats FROM ats_ledger
  WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL GROUP BY ALL
), hs AS (SELECT outlet_id, product_id, max(hour) AS last_sale_hour,
                 count(*) FILTER (WHERE hour >= TIMESTAMP '2026-04-30 00:00:00') AS recent
          FROM hourly_sales GROUP BY ALL)
SELECT l.outlet_id, l.product_id, l.ats, hs.last_sale_hour
FROM latest l LEFT JOIN hs USING (outlet_id, product_id)
WHERE l.ats > 0 AND coalesce(hs.recent, 0) = 0
