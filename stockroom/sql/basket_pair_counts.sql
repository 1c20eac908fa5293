-- Pairs of products bought in the same sale, in at least three sales.
WITH p AS (SELECT DISTINCT order_id, product_id FROM sales_lines WHERE product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
FROM p a JOIN p b ON a.order_id = b.order_id AND a.product_id COLLATE "binary" < b.product_id COLLATE "binary"
GROUP BY ALL HAVING count(*) >= 3
