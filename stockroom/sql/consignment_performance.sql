-- Delivery performance of consignments per outlet, type and month ordered.
SELECT outlet_id, type, CAST(date_trunc('month', o) AS DATE) AS month, count(*) AS consignments,
  count(r) AS received, count(*) FILTER (WHERE r <= d) AS on_time,
  avg((epoch(r) - epoch(o)) / 86400.0) AS avg_days_to_receive
FROM (
  SELECT outlet_id, type, try_cast(consignment_date AS TIMESTAMP) AS o, try_cast(due_at AS TIMESTAMP) AS d,
         try_cast(received_at AS TIMESTAMP) AS r
  FROM raw_consignments
  WHERE run_id = (SELECT max(run_id) FROM raw_consignments) AND id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1
)
GROUP BY ALL
