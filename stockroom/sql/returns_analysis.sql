-- Returns linked to the sales they refund.
SELECT r.id AS return_id, r.return_for AS original_id, o.id IS NOT NULL AS original_found,
  CASE WHEN o.id IS NOT NULL THEN CAST(trunc((epoch(try_cast(r.sale_date AS TIMESTAMP)) - epoch(try_cast(o.sale_date AS TIMESTAMP))) / 86400) AS INTEGER) END AS days_to_return,
  CASE WHEN len(r.register_sale_products) > 0 THEN
    CAST(list_sum(list_transform(r.register_sale_products, lambda x: try_cast(x.quantity AS DECIMAL(26,12)))) AS DECIMAL(26,12)) END AS return_units
FROM sales_stored r LEFT JOIN sales_stored o ON o.id = r.return_for
WHERE r.return_for IS NOT NULL AND r.return_for <> ''
