-- Orders, lines, units and revenue per outlet, day and channel.
SELECT register_outlet_id AS outlet_id, CAST(sale_date AS DATE) AS sale_day, store_type,
  count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(quantity) AS DECIMAL(38,12)) AS units, CAST(sum(price_total) AS DECIMAL(28,5)) AS revenue
FROM lines_at_outlet GROUP BY ALL
