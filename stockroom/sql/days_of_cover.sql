-- Days current stock lasts at the trailing 28-day sales rate.
WITH k AS (
  SELECT outlet_id, product_id,
    coalesce(arg_max_null(ats, asof_time) FILTER (WHERE asof_time <= TIMESTAMP '2026-05-30 00:00:00'), 0)::BIGINT AS current_ats
  FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL
), s AS (
  SELECT outlet_id, product_id, -sum(units) AS u FROM hourly_sales
  WHERE hour >= TIMESTAMP '2026-05-02 00:00:00' AND hour < TIMESTAMP '2026-05-30 00:00:00' GROUP BY ALL
)
SELECT k.outlet_id, k.product_id, k.current_ats, coalesce(CAST(s.u AS DOUBLE), 0) / 28 AS daily_units,
  CASE WHEN coalesce(CAST(s.u AS DOUBLE), 0) / 28 > 0 THEN k.current_ats / (CAST(s.u AS DOUBLE) / 28) END AS days_of_cover
FROM k LEFT JOIN s USING (outlet_id, product_id)
