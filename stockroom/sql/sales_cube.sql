-- Every subtotal by outlet, product type and month, with orders counted distinctly.
WITH l AS (
  SELECT x.register_outlet_id AS outlet_id, p.type AS product_type,
         CAST(date_trunc('month', x.sale_date) AS DATE) AS month, x.order_id, x.quantity, x.price_total
  FROM lines_at_outlet x LEFT JOIN products_stored p ON x.product_id = p.id
)
SELECT outlet_id, product_type, month, grouping(outlet_id) = 1 AS all_outlets, grouping(product_type) = 1 AS all_types,
       grouping(month) = 1 AS all_months, count(DISTINCT order_id) AS orders,
       CAST(sum(quantity) AS DECIMAL(38,12)) AS units, CAST(sum(price_total) AS DECIMAL(28,5)) AS revenue
FROM l GROUP BY CUBE (outlet_id, product_type, month)
