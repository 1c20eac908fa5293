-- Price changes between the catalogue snapshots where a product is present.
WITH s AS (
  SELECT id, run_id, try_cast(price AS DECIMAL(18,5)) AS price FROM raw_products
  WHERE id IS NOT NULL AND length(id) <= 100
  QUALIFY row_number() OVER (PARTITION BY run_id, id ORDER BY page, pos) = 1
), p AS (SELECT *, lag(price) OVER w AS old_price, row_number() OVER w AS rn FROM s
         WINDOW w AS (PARTITION BY id ORDER BY run_id))
SELECT id AS product_id, run_id, old_price, price AS new_price FROM p
WHERE rn > 1 AND old_price IS DISTINCT FROM price
