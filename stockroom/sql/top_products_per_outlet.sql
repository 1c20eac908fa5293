-- Ten best-selling products per outlet.
SELECT outlet_id, CAST(rank AS INTEGER) AS rank, product_id, units FROM (
  SELECT outlet_id, product_id, units,
    row_number() OVER (PARTITION BY outlet_id ORDER BY units DESC, product_id COLLATE "binary") AS rank
  FROM (SELECT register_outlet_id AS outlet_id, product_id, CAST(sum(quantity) AS DECIMAL(38,12)) AS units
        FROM lines_at_outlet WHERE product_id IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
