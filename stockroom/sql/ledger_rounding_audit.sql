-- Final ledger balance against the exact unrounded sum of units since the last reset.
WITH r AS (
  SELECT outlet_id, product_id,
         coalesce(max(n) FILTER (WHERE status IN ('ATS', 'STOCKTAKE_COMPLETE') AND units IS NOT NULL), 1) AS from_n
  FROM ledger_input GROUP BY outlet_id, product_id
), a AS (
  SELECT i.outlet_id, i.product_id,
         count(*) FILTER (WHERE i.units <> floor(i.units)) AS fractional_steps,
         count(*) FILTER (WHERE i.units - floor(i.units) = 0.5) AS half_steps,
         CAST(sum(i.units) AS DECIMAL(26,12)) AS exact_balance
  FROM ledger_input i JOIN r ON i.outlet_id = r.outlet_id AND i.product_id = r.product_id AND i.n >= r.from_n
  GROUP BY i.outlet_id, i.product_id
), l AS (
  SELECT outlet_id, product_id, arg_max_null(ats, asof_time) AS ledger_balance
  FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL
  GROUP BY outlet_id, product_id
)
SELECT a.outlet_id, a.product_id, fractional_steps, half_steps, exact_balance, ledger_balance,
       CAST(ledger_balance - exact_balance AS DECIMAL(26,12)) AS rounding_drift
FROM a LEFT JOIN l ON a.outlet_id = l.outlet_id AND a.product_id = l.product_id
