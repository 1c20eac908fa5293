-- Recency, frequency and monetary value per known customer.
SELECT customer_id, max(sale_date) AS last_sale,
  CAST(DATE '2026-05-30' - CAST(max(sale_date) AS DATE) AS INTEGER) AS recency_days,
  count(DISTINCT order_id) AS orders, CAST(coalesce(sum(price_total), 0) AS DECIMAL(28,5)) AS spend
FROM sales_lines WHERE customer_id IS NOT NULL AND customer_id <> '66ae4a2c-ba22-6fff-8000-e7bd734e4145'
GROUP BY ALL
