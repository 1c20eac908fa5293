-- Inserted and updated ids per sales run.
WITH i AS (SELECT DISTINCT run_id, id FROM raw_register_sales WHERE id IS NOT NULL AND length(id) <= 100),
f AS (SELECT *, min(run_id) OVER (PARTITION BY id) AS first_run FROM i)
SELECT run_id, count(*) FILTER (WHERE first_run = run_id) AS inserted, count(*) FILTER (WHERE first_run < run_id) AS updated
FROM f GROUP BY run_id
