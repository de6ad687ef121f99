WITH entities(entity) AS (VALUES ('item'), ('category'), ('trait')),
newest AS (
  SELECT 'item' AS entity, max(loaded_at) AS last_loaded_at FROM item_ledger
  UNION ALL SELECT 'category', max(loaded_at) FROM category_ledger
  UNION ALL SELECT 'trait', max(loaded_at) FROM trait_ledger)
SELECT e.entity, n.last_loaded_at,
       (n.last_loaded_at IS NULL OR n.last_loaded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 24 HOUR) AS stale
FROM entities e LEFT JOIN newest n USING (entity)
