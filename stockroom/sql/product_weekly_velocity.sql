-- Weekly units and orders per outlet and product.
SELECT register_outlet_id AS outlet_id, product_id, CAST(date_trunc('week', sale_date) AS DATE) AS week_start,
  CAST(sum(quantity) AS DECIMAL(38,12)) AS units, count(DISTINCT order_id) AS orders
FROM lines_at_outlet GROUP BY ALL
