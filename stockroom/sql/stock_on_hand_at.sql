-- Balance of every ledger key as of 2026-05-01 00:00 UTC, inclusive.
SELECT outlet_id, product_id,
  coalesce(arg_max_null(ats, asof_time) FILTER (WHERE asof_time <= TIMESTAMP '2026-05-01 00:00:00'), 0)::BIGINT AS ats
FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
