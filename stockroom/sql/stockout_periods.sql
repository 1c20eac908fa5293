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
