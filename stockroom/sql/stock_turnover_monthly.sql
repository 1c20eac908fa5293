-- Units sold over time-weighted mean balance per key and month.
WITH keys AS (SELECT DISTINCT outlet_id, product_id FROM ats_ledger
              WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2026-03-01', DATE '2026-06-01', INTERVAL 1 MONTH) t(m)),
spans AS (
  SELECT outlet_id, product_id, coalesce(ats, 0) AS ats, asof_time AS s,
         coalesce(lead(asof_time) OVER (PARTITION BY outlet_id, product_id ORDER BY asof_time), TIMESTAMP '2100-01-01') AS e
  FROM ats_ledger WHERE outlet_id IS NOT NULL AND product_id IS NOT NULL AND asof_time IS NOT NULL
),
area AS (
  SELECT sp.outlet_id, sp.product_id, m.month,
    sum(sp.ats * (epoch(least(sp.e, CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP))) - epoch(greatest(sp.s, CAST(m.month AS TIMESTAMP))))) AS a
  FROM spans sp JOIN months m ON sp.s < CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP) AND sp.e > CAST(m.month AS TIMESTAMP)
  GROUP BY ALL
),
sold AS (SELECT outlet_id, product_id, CAST(date_trunc('month', hour) AS DATE) AS month, -sum(units) AS u
         FROM hourly_sales GROUP BY ALL)
SELECT k.outlet_id, k.product_id, m.month,
  coalesce(CAST(sold.u AS DOUBLE), 0) AS units_sold,
  coalesce(CAST(area.a AS DOUBLE), 0) / (epoch(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)) - epoch(CAST(m.month AS TIMESTAMP))) AS avg_ats,
  CASE WHEN coalesce(CAST(area.a AS DOUBLE), 0) > 0
       THEN coalesce(CAST(sold.u AS DOUBLE), 0) / (CAST(area.a AS DOUBLE) / (epoch(CAST(m.month + INTERVAL 1 MONTH AS TIMESTAMP)) - epoch(CAST(m.month AS TIMESTAMP)))) END AS turnover
FROM keys k CROSS JOIN months m
LEFT JOIN area USING (outlet_id, product_id, month)
LEFT JOIN sold USING (outlet_id, product_id, month)
