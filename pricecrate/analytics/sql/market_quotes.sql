-- The wholesale rows with numeric prices, and whether these agree.
SELECT run_id, row_pos, scraped_at,
    lower(nullif(nullif(trim(regexp_replace(agmarknet_commodity, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A'))
        AS commodity,
    nullif(nullif(trim(regexp_replace(agmarknet_variety, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A')
        AS variety,
    nullif(TRY_CAST(replace(regexp_extract(agmarknet_max, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS max_price,
    nullif(TRY_CAST(replace(regexp_extract(agmarknet_min, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS min_price,
    nullif(TRY_CAST(replace(regexp_extract(agmarknet_modal, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS modal_price,
    CASE WHEN max_price IS NULL OR min_price IS NULL OR modal_price IS NULL THEN 'incomplete'
        WHEN modal_price BETWEEN min_price AND max_price THEN 'ok' ELSE 'inconsistent' END AS status
FROM master_archive
WHERE site = 'Agmarknet' AND commodity IS NOT NULL
