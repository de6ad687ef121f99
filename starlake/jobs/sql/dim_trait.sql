SELECT id AS trait_id,
       json_extract_string(raw_payload, '$.name') AS trait_name,
       CASE WHEN lower(trim(json_extract_string(raw_payload, '$.is_main_series'))) IN ('true', '1') THEN true
            WHEN lower(trim(json_extract_string(raw_payload, '$.is_main_series'))) IN ('false', '0') THEN false
       END AS is_main_series,
       loaded_at AS ingested_at
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY loaded_at DESC, source_file DESC, raw_payload DESC) AS rn
  FROM trait_ledger)
WHERE rn = 1
