-- Outlet field changes between runs.
WITH p AS (SELECT * FROM raw_outlets WHERE id IS NOT NULL AND length(id) <= 100
           QUALIFY row_number() OVER (PARTITION BY id, run_id ORDER BY page DESC, pos DESC) = 1),
u AS (SELECT id, run_id, unnest(['name','physical_address1','physical_address2','physical_suburb','physical_city','physical_postcode','physical_state']) AS field,
             unnest([name, physical_address1, physical_address2, physical_suburb, physical_city, physical_postcode, physical_state]) AS value FROM p)
SELECT id, run_id, field, old_value, value AS new_value FROM (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS rn FROM u WINDOW w AS (PARTITION BY id, field ORDER BY run_id)
) WHERE rn > 1 AND old_value IS DISTINCT FROM value
