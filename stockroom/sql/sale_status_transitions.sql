-- Status changes between successive arrivals of a sale.
SELECT id, run_id, page, pos, from_status, status AS to_status FROM (
  SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS rn
  FROM (SELECT DISTINCT ON (run_id, page, pos) id, run_id, page, pos, status FROM raw_register_sales
        WHERE id IS NOT NULL AND length(id) <= 100)
  WINDOW w AS (PARTITION BY id ORDER BY run_id, page, pos)
) WHERE rn > 1 AND from_status IS DISTINCT FROM status
