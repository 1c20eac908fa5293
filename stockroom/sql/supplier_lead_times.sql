-- Days from ordering to receipt of supplier deliveries, per supplier and month received.
SELECT supplier_id, CAST(date_trunc('month', r) AS DATE) AS month, count(*) AS deliveries,
  avg((epoch(r) - epoch(c)) / 86400.0) AS avg_lead_days,
  max((epoch(r) - epoch(c)) / 86400.0) AS max_lead_days,
  count(*) FILTER (WHERE r > d) AS late
FROM (
  SELECT supplier_id, try_cast(received_at AS TIMESTAMP) AS r, try_cast(created_at AS TIMESTAMP) AS c,
         try_cast(due_at AS TIMESTAMP) AS d
  FROM movements_stored WHERE type = 'SUPPLIER' AND status = 'RECEIVED'
)
WHERE r IS NOT NULL
GROUP BY ALL
