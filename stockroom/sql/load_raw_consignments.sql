-- Latest run only; the first arrival of each accepted id is stored.
SELECT k.id, k.run_id, k.page, k.pos, to_json(d) AS data
FROM (SELECT * FROM raw_consignments
      WHERE run_id = (SELECT max(run_id) FROM raw_consignments) AND id IS NOT NULL AND length(id) <= 100
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY page, pos) = 1) k,
LATERAL (SELECT k.* EXCLUDE (id, run_id, page, pos, fetched_at)) d
