-- Units received against units expected on supplier deliveries, per supplier and month received.
SELECT supplier_id, CAST(date_trunc('month', received_at) AS DATE) AS month, count(*) AS lines,
  sum(count) AS units_expected, sum(received) AS units_received,
  count(*) FILTER (WHERE received < count) AS short_lines,
  CASE WHEN sum(count) <> 0 THEN CAST(sum(received) AS DOUBLE) / CAST(sum(count) AS DOUBLE) END AS fill_rate
FROM movement_lines
WHERE type = 'SUPPLIER' AND status = 'RECEIVED' AND received_at IS NOT NULL
GROUP BY ALL
