-- Debts of open laybys and account sales by days since the sale.
WITH owed AS (
  SELECT customer_id, try_cast(sale_date AS TIMESTAMP) AS sale_date, try_cast(totals.total_to_pay AS DECIMAL(18,5)) AS due,
    DATE '2026-05-30' - CAST(try_cast(sale_date AS TIMESTAMP) AS DATE) AS age
  FROM sales_stored WHERE status IN ('LAYBY', 'ONACCOUNT') AND try_cast(totals.total_to_pay AS DECIMAL(18,5)) > 0
)
SELECT customer_id, count(*) AS sales, CAST(sum(due) AS DECIMAL(28,5)) AS owed,
  CAST(coalesce(sum(due) FILTER (age <= 30), 0) AS DECIMAL(28,5)) AS owed_to_30,
  CAST(coalesce(sum(due) FILTER (age BETWEEN 31 AND 60), 0) AS DECIMAL(28,5)) AS owed_31_to_60,
  CAST(coalesce(sum(due) FILTER (age > 60), 0) AS DECIMAL(28,5)) AS owed_over_60,
  CAST(coalesce(sum(due) FILTER (age IS NULL), 0) AS DECIMAL(28,5)) AS owed_undated, min(sale_date) AS oldest_sale
FROM owed GROUP BY ALL
