-- The sales lines table, as written for lookups.
SELECT order_id, row_id, product_id, contact_email, quantity, price_total FROM sales_lines
