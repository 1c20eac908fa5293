-- Sales whose customer ids disagree.
SELECT id AS order_id, customer_id, customer.id AS nested_customer_id FROM sales_stored
WHERE customer_id IS DISTINCT FROM customer.id
