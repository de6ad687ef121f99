WITH rows AS (
  SELECT 'item' AS entity, id, raw_payload, source_file FROM item_ledger
  UNION ALL SELECT 'category', id, raw_payload, source_file FROM category_ledger
  UNION ALL SELECT 'trait', id, raw_payload, source_file FROM trait_ledger)
SELECT entity, id, raw_payload, count(*)::BIGINT AS n_rows, count(DISTINCT source_file)::BIGINT AS n_files
FROM rows
GROUP BY entity, id, raw_payload
HAVING count(*) > 1
