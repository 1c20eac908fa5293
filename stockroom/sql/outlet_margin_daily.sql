-- Revenue and cost per outlet and day over complete lines.
WITH lines AS (
  SELECT register_outlet_id AS outlet_id, CAST(sale_date AS DATE) AS sale_day, price_total, cost,
    CAST(quantity * CASE WHEN product_id = 'c457b643-97a2-5fff-8000-60c0eb0a5980' THEN 640 ELSE 1 END AS DECIMAL(19,7)) AS sold
  FROM lines_at_outlet
)
SELECT outlet_id, sale_day, CAST(sum(price_total) FILTER (complete) AS DECIMAL(28,5)) AS revenue,
  CAST(sum(cost * sold) FILTER (complete) AS DECIMAL(38,12)) AS cost,
  CAST(sum(price_total - cost * sold) FILTER (complete) AS DECIMAL(38,12)) AS margin,
  count(*) FILTER (NOT complete) AS incomplete_lines
FROM (SELECT *, price_total IS NOT NULL AND cost IS NOT NULL AND sold IS NOT NULL AS complete FROM lines)
GROUP BY ALL
