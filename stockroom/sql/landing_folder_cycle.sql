WITH rows AS (
    SELECT DISTINCT run_id, page, pos, id FROM raw_register_sales
), accepted AS (
    SELECT id, min(run_id) AS first_run FROM rows WHERE id IS NOT NULL AND length(id) <= 100 GROUP BY id
), runs AS (
    SELECT run_id, count(DISTINCT page) AS landed, count(*) AS records,
           count(*) FILTER (WHERE id IS NULL OR length(id) > 100) AS rejected
    FROM rows GROUP BY run_id
)
SELECT run_id, coalesce(lag(landed) OVER (ORDER BY run_id), 0) AS cleared, landed, records, rejected,
       (SELECT count(*) FROM accepted WHERE first_run <= runs.run_id) AS stored
FROM runs
