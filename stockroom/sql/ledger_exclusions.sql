-- Stock events that never reach the ledger, by reason.
WITH c AS (
  SELECT 'unknown_register' AS reason, count(*) AS n FROM sales_lines l
    WHERE l.register_id IS NULL OR l.register_id NOT IN (SELECT register_id FROM registers_dim)
  UNION ALL SELECT 'null_product', count(*) FROM movement_history WHERE product_id IS NULL
  UNION ALL SELECT 'open_movement_line', count(*) FROM movement_lines
    WHERE status IS NULL OR status NOT IN ('RECEIVED', 'STOCKTAKE_COMPLETE')
  UNION ALL SELECT 'null_outlet_or_time', count(*) FROM ledger_steps
    WHERE product_id IS NOT NULL AND (outlet_id IS NULL OR received_at IS NULL)
)
SELECT reason, CAST(n AS BIGINT) AS rows FROM c
