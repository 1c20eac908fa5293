-- The stored sales after every run in turn, summed per day and compared with the run before.
WITH runs AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS before FROM (SELECT DISTINCT run_id FROM raw_register_sales)),
stored AS (
  SELECT r.run_id, s.id, CAST(try_cast(s.sale_date AS TIMESTAMP) AS DATE) AS sale_day,
    coalesce(try_cast(s.total_price AS DECIMAL(18,5)), 0) AS price, s.status
  FROM runs r JOIN raw_register_sales s ON s.run_id <= r.run_id
  WHERE s.id IS NOT NULL AND length(s.id) <= 100
  QUALIFY row_number() OVER (PARTITION BY r.run_id, s.id ORDER BY s.run_id DESC, s.page DESC, s.pos DESC) = 1
),
days AS (
  SELECT run_id, sale_day, count(*) AS sales, sum(price) AS revenue, coalesce(sum(price) FILTER (status = 'VOIDED'), 0) AS voided
  FROM stored GROUP BY ALL
),
seen AS (SELECT r.run_id, r.before, d.sale_day FROM runs r CROSS JOIN (SELECT DISTINCT sale_day FROM days) d),
both_runs AS (
  SELECT s.run_id, s.sale_day, coalesce(a.sales, 0) AS sales, coalesce(a.revenue, 0) AS revenue, coalesce(a.voided, 0) AS voided,
    coalesce(b.sales, 0) AS old_sales, coalesce(b.revenue, 0) AS old_revenue, coalesce(b.voided, 0) AS old_voided
  FROM seen s
  LEFT JOIN days a ON a.run_id = s.run_id AND a.sale_day IS NOT DISTINCT FROM s.sale_day
  LEFT JOIN days b ON b.run_id = s.before AND b.sale_day IS NOT DISTINCT FROM s.sale_day
)
SELECT run_id, sale_day, sales, revenue, voided, revenue - old_revenue AS revenue_change
FROM both_runs WHERE (sales, revenue, voided) <> (old_sales, old_revenue, old_voided)
