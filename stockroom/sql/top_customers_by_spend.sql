-- Twenty customers with the greatest spend.
SELECT CAST(row_number() OVER (ORDER BY spend DESC, customer_id COLLATE "binary") AS INTEGER) AS rank, customer_id, spend, orders
FROM (SELECT customer_id, CAST(coalesce(sum(price_total), 0) AS DECIMAL(28,5)) AS spend, count(DISTINCT order_id) AS orders
      FROM sales_lines WHERE customer_id IS NOT NULL AND customer_id <> '66ae4a2c-ba22-6fff-8000-e7bd734e4145'
      GROUP BY ALL)
QUALIFY rank <= 20
