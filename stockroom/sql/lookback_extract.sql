-- Rows updated within 120 hours before their run.
SELECT run_id, page, pos, id, try_cast(updated_at AS TIMESTAMP) AS updated_at
FROM (SELECT DISTINCT ON (run_id, page, pos) * FROM raw_register_sales)
WHERE try_cast(updated_at AS TIMESTAMP) >= (fetched_at AT TIME ZONE 'UTC') - INTERVAL 120 HOUR
