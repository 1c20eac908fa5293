-- Goods received per supplier and month.
SELECT supplier_id, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS lines,
  CAST(sum(CASE WHEN received IS NOT NULL AND cost IS NOT NULL THEN received END) AS DECIMAL(28,5)) AS units,
  CAST(sum(CASE WHEN received IS NOT NULL AND cost IS NOT NULL THEN received * cost END) AS DECIMAL(38,10)) AS cost
FROM movement_lines WHERE type = 'SUPPLIER' AND status = 'RECEIVED' GROUP BY ALL
