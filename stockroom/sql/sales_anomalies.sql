-- Outlet days whose revenue is over three deviations off the trailing 28 days.
WITH d AS (
  SELECT register_outlet_id AS outlet_id, CAST(sale_date AS DATE) AS sale_day, coalesce(sum(price_total), 0) AS revenue
  FROM lines_at_outlet WHERE sale_date IS NOT NULL GROUP BY ALL
), span AS (SELECT outlet_id, min(sale_day) AS f, max(sale_day) AS l FROM d GROUP BY ALL),
cal AS (SELECT outlet_id, CAST(unnest(generate_series(f, l, INTERVAL 1 DAY)) AS DATE) AS sale_day FROM span),
filled AS (
  SELECT c.outlet_id, c.sale_day, CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue
  FROM cal c LEFT JOIN d ON c.outlet_id IS NOT DISTINCT FROM d.outlet_id AND c.sale_day = d.sale_day
), s AS (
  SELECT *, count(*) OVER w AS n, avg(revenue) OVER w AS mean_28, stddev_pop(revenue) OVER w AS sd_28
  FROM filled WINDOW w AS (PARTITION BY outlet_id ORDER BY sale_day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
SELECT outlet_id, sale_day, revenue, mean_28, sd_28, (revenue - mean_28) / sd_28 AS z
FROM s WHERE n >= 14 AND sd_28 > 0 AND abs((revenue - mean_28) / sd_28) > 3
