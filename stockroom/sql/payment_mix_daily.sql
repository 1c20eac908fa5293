-- Payments per day and payment type.
SELECT CAST(try_cast(p.payment_date AS TIMESTAMP) AS DATE) AS pay_day, p.name, count(*) AS payments,
  CAST(sum(try_cast(p.amount AS DECIMAL(18,5))) AS DECIMAL(28,5)) AS amount
FROM (SELECT unnest(register_sale_payments) AS p FROM sales_stored) GROUP BY ALL
