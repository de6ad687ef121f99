SELECT id, raw_payload, source_file, loaded_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) AS rn
  FROM item_ledger)
WHERE rn = 1
