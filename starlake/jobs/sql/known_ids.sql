SELECT DISTINCT 'item' AS entity, id FROM item_ledger WHERE id IS NOT NULL
UNION
SELECT DISTINCT 'category', id FROM category_ledger WHERE id IS NOT NULL
UNION
SELECT DISTINCT 'trait', id FROM trait_ledger WHERE id IS NOT NULL
