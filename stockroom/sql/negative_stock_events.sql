-- Moments a balance drops below zero.
SELECT outlet_id, product_id, asof_time, ats, previous_ats FROM (
  SELECT *, lag(ats) OVER w AS previous_ats, row_number() OVER w AS rn
  FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL
  WINDOW w AS (PARTITION BY outlet_id, product_id ORDER BY asof_time)
) WHERE ats < 0 AND (rn = 1 OR previous_ats IS NULL OR previous_ats >= 0)
