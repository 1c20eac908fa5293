-- Latest catalogue run, first arrival per accepted id, stamped with the run's fetch time.
SELECT k.id, k.fetched_at AT TIME ZONE 'UTC' AS asof_time, k.page, k.pos, to_json(d) AS data
FROM (SELECT * FROM raw_products
      WHERE run_id = (SELECT max(run_id) FROM raw_products) AND id IS NOT NULL AND length(id) <= 100
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1) k,
LATERAL (SELECT k.* EXCLUDE (id, run_id, page, pos, fetched_at)) d
