-- Products whose supplier name matches no supplier.
SELECT product_id, supplier_name, CASE WHEN supplier_name IS NULL OR supplier_name = '' THEN 'missing' ELSE 'unmatched' END AS reason
FROM (SELECT id AS product_id, supplier_name FROM products_stored)
WHERE supplier_name IS NULL OR supplier_name = ''
   OR supplier_name NOT IN (SELECT name FROM suppliers_stored WHERE name IS NOT NULL)
