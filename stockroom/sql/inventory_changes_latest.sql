-- Rows the newest catalogue run appends to the log.
SELECT * FROM inventory_log WHERE asof_time = (SELECT fetched_at AT TIME ZONE 'UTC' FROM raw_products WHERE run_id = (SELECT max(run_id) FROM raw_products) LIMIT 1)
