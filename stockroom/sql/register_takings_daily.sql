-- Takings per register, day and payment type.
WITH t AS (
  SELECT register_id, CAST(try_cast(p.payment_date AS TIMESTAMP) AS DATE) AS pay_day, p.name, count(*) AS payments,
    CAST(sum(try_cast(p.amount AS DECIMAL(18,5))) AS DECIMAL(28,5)) AS amount
  FROM (SELECT register_id, unnest(register_sale_payments) AS p FROM sales_stored WHERE register_id IS NOT NULL)
  GROUP BY ALL
)
SELECT t.*, r.outlet_id FROM t LEFT JOIN registers_dim r USING (register_id)
