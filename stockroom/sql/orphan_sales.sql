-- Sales at NULL or unknown registers.
SELECT order_id, any_value(register_id) AS register_id, any_value(sale_date) AS sale_date, count(*) AS lines,
  CAST(sum(quantity) AS DECIMAL(26,12)) AS units
FROM sales_lines l
WHERE order_id IN (SELECT order_id FROM sales_lines
                   WHERE register_id IS NULL OR register_id NOT IN (SELECT register_id FROM registers_dim))
GROUP BY ALL
