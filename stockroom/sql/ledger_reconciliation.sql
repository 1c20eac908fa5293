-- Logged catalogue counts against the ledger balance just before them.
WITH c AS (
  SELECT outlet_id, product_id, asof_time AS counted_at, CAST(sum(ats) AS DECIMAL(26,12)) AS counted
  FROM inventory_log WHERE outlet_id IS NOT NULL AND ats IS NOT NULL AND asof_time IS NOT NULL
  GROUP BY ALL
), e AS (
  SELECT c.*, coalesce((SELECT arg_max_null(l.ats, l.asof_time) FROM ats_ledger l
     WHERE l.outlet_id = c.outlet_id AND l.product_id = c.product_id AND l.asof_time < c.counted_at), 0)::BIGINT AS expected
  FROM c
)
SELECT outlet_id, product_id, counted_at, counted, expected, CAST(counted - expected AS DECIMAL(26,12)) AS drift FROM e
