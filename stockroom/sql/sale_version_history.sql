-- Versions of each sale with validity by run.
WITH a AS (SELECT * FROM raw_register_sales WHERE id IS NOT NULL AND length(id) <= 100),
v AS (
  SELECT id, updated_at, arg_max_null(status, (run_id, page, pos)) AS status, arg_max_null(invoice_number, (run_id, page, pos)) AS invoice_number,
    min((run_id, page, pos)) AS first_arr, max((run_id, page, pos)) AS last_arr
  FROM a GROUP BY id, updated_at
)
SELECT id, updated_at, status, invoice_number, first_arr[1] AS first_run_id,
  CASE WHEN last_arr = max(last_arr) OVER (PARTITION BY id) THEN NULL ELSE lead(first_arr[1]) OVER (PARTITION BY id ORDER BY first_arr) END AS next_run_id,
  last_arr = max(last_arr) OVER (PARTITION BY id) AS is_current
FROM v
