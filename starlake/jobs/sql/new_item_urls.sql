WITH elements AS (
  SELECT unnest(json_extract(body, '$.results[*]')) AS e
  FROM listing_pages
  WHERE json_valid(body) AND json_type(body, '$.results') = 'ARRAY'),
urls AS (
  SELECT DISTINCT json_extract_string(e, '$.url') AS url
  FROM elements
  WHERE json_type(e, '$.url') = 'VARCHAR'),
ids AS (
  SELECT url,
         CASE WHEN regexp_full_match(regexp_extract(url, '([^/]*)/*$', 1), '[0-9]+')
              THEN TRY_CAST(regexp_extract(url, '([^/]*)/*$', 1) AS BIGINT) END AS item_id
  FROM urls)
SELECT item_id, min(url) AS url
FROM ids
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT id FROM item_ledger WHERE id IS NOT NULL)
GROUP BY item_id
