-- Sales at the usual rate for the hours without stock, each sale looked up among its key's stock-outs.
WITH periods AS (
  -- Maximal runs of rows at or below zero.
  WITH r AS (
    SELECT *, lead(asof_time) OVER w AS next_t, lag(ats <= 0) OVER w AS prev_out
    FROM ats_ledger
    WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL AND ats IS NOT NULL
    WINDOW w AS (PARTITION BY outlet_id, product_id ORDER BY asof_time)
  ), s AS (
    SELECT *, sum(CASE WHEN ats <= 0 AND coalesce(NOT prev_out, true) THEN 1 ELSE 0 END)
                OVER (PARTITION BY outlet_id, product_id ORDER BY asof_time) AS period
    FROM r
  )
  SELECT outlet_id, product_id, min(asof_time) AS start_time, arg_max_null(next_t, asof_time) AS end_time,
         min(ats) AS min_ats
  FROM s WHERE ats <= 0 GROUP BY outlet_id, product_id, period
),
spans AS (
  SELECT outlet_id, product_id, greatest(min(asof_time), TIMESTAMP '2026-03-01') AS b, TIMESTAMP '2026-05-30' AS e
  FROM ats_ledger
  WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL AND ats IS NOT NULL
  GROUP BY ALL
),
outs AS (
  SELECT s.outlet_id, s.product_id, b, e,
    sum(greatest(0, epoch_us(least(coalesce(end_time, e), e)) - epoch_us(greatest(start_time, b)))) / 3.6e9 AS hours_out
  FROM spans s JOIN periods p USING (outlet_id, product_id) GROUP BY ALL
),
sold AS (
  SELECT o.*, (epoch_us(e) - epoch_us(b)) / 3.6e9 - hours_out AS hours_in, h.units,
    EXISTS (SELECT 1 FROM periods p WHERE p.outlet_id = o.outlet_id AND p.product_id = o.product_id
            AND h.hour > p.start_time AND h.hour < coalesce(p.end_time, e)) AS without
  FROM outs o LEFT JOIN hourly_sales h
    ON h.outlet_id = o.outlet_id AND h.product_id = o.product_id AND h.hour >= b AND h.hour < e
  WHERE hours_out > 0
),
sums AS (
  SELECT outlet_id, product_id, hours_out, hours_in,
    CAST(coalesce(sum(-units) FILTER (NOT without), 0) AS DOUBLE) AS sold_in,
    CAST(coalesce(sum(-units) FILTER (without), 0) AS DOUBLE) AS sold_out
  FROM sold GROUP BY outlet_id, product_id, hours_out, hours_in
),
lost AS (
  SELECT *, CASE WHEN hours_in >= 168 THEN greatest(sold_in / hours_in * hours_out - sold_out, 0) END AS lost_units FROM sums
)
SELECT l.*, l.lost_units * CAST(try_cast(p.price AS DECIMAL(18,5)) AS DOUBLE) AS lost_revenue
FROM lost l LEFT JOIN products_stored p ON p.id = l.product_id
