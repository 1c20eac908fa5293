-- Orders, lines and revenue per day and channel.
SELECT CAST(sale_date AS DATE) AS sale_day, store_type, count(DISTINCT order_id) AS orders, count(*) AS lines,
  CAST(sum(price_total) AS DECIMAL(28,5)) AS revenue
FROM sales_lines GROUP BY ALL
