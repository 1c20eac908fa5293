-- Completed stocktakes against the ledger balance just before them.
WITH c AS (
  SELECT outlet_id, product_id, created_at AS counted_at, CAST(sum(received) AS DECIMAL(26,12)) AS counted
  FROM movement_lines
  WHERE status = 'STOCKTAKE_COMPLETE' AND outlet_id IS NOT NULL AND product_id IS NOT NULL AND created_at IS NOT NULL
  GROUP BY ALL
), e AS (
  SELECT c.*, coalesce((SELECT arg_max_null(l.ats, l.asof_time) FROM ats_ledger l
     WHERE l.outlet_id = c.outlet_id AND l.product_id = c.product_id AND l.asof_time < c.counted_at), 0)::BIGINT AS expected
  FROM c
)
SELECT outlet_id, product_id, counted_at, counted, expected,
       CAST(counted - expected AS DECIMAL(26,12)) AS variance FROM e
