SELECT id AS category_id, json_extract_string(raw_payload, '$.name') AS category_name, loaded_at AS ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) AS rn
  FROM category_ledger)
WHERE rn = 1
