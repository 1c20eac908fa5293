-- Stored sales whose header totals disagree with lines or payments.
WITH s AS (
  SELECT id AS order_id, try_cast(total_price AS DECIMAL(18,5)) AS total_price,
    CAST(coalesce(list_sum(list_transform(register_sale_products, lambda x: try_cast(x.price_total AS DECIMAL(18,5)))), 0) AS DECIMAL(28,5)) AS lines_price,
    try_cast(total_tax AS DECIMAL(18,5)) AS total_tax,
    CAST(coalesce(list_sum(list_transform(register_sale_products, lambda x: try_cast(x.tax_total AS DECIMAL(18,5)))), 0) AS DECIMAL(28,5)) AS lines_tax,
    try_cast(totals.total_payment AS DECIMAL(18,5)) AS total_payment,
    CAST(coalesce(list_sum(list_transform(register_sale_payments, lambda x: try_cast(x.amount AS DECIMAL(18,5)))), 0) AS DECIMAL(28,5)) AS payments
  FROM sales_stored
)
SELECT * FROM s WHERE total_price IS DISTINCT FROM lines_price OR total_tax IS DISTINCT FROM lines_tax
  OR total_payment IS DISTINCT FROM payments OR total_price IS NULL OR total_tax IS NULL OR total_payment IS NULL
