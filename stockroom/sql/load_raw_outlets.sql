-- Upsert over every run: the last arrival of each accepted id is stored.
SELECT k.id, k.run_id, k.page, k.pos, to_json(d) AS data
FROM (SELECT * FROM raw_outlets WHERE id IS NOT NULL AND length(id) <= 100
      QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, page DESC, pos DESC) = 1) k,
LATERAL (SELECT k.* EXCLUDE (id, run_id, page, pos, fetched_at)) d
