-- The retailers' rows with clean texts and numeric prices.
WITH texts AS (
    SELECT run_id, row_pos, scraped_at, site, search_term, bigbasket_title AS title_text,
        bigbasket_pack_size AS pack_text, bigbasket_price AS price_text, bigbasket_original_price AS list_text
    FROM master_archive WHERE site = 'BigBasket'
    UNION ALL
    SELECT run_id, row_pos, scraped_at, site, search_term, dmart_title, NULL, dmart_price, dmart_mrp
    FROM master_archive WHERE site = 'DMart'
    UNION ALL
    SELECT run_id, row_pos, scraped_at, site, search_term, hyperpure_product_title, NULL, hyperpure_price, NULL
    FROM master_archive WHERE site = 'Hyperpure'
    UNION ALL
    SELECT run_id, row_pos, scraped_at, site, search_term, jiomart_title, NULL, jiomart_price, jiomart_real_price
    FROM master_archive WHERE site = 'JioMart'
)
SELECT run_id, row_pos, scraped_at, site,
    lower(nullif(nullif(trim(regexp_replace(search_term, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A')) AS term,
    nullif(nullif(trim(regexp_replace(title_text, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A') AS title,
    coalesce(nullif(nullif(trim(regexp_replace(pack_text, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A'), '')
        AS pack,
    nullif(TRY_CAST(replace(regexp_extract(price_text, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS price,
    nullif(TRY_CAST(replace(regexp_extract(list_text, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS list_price
FROM texts
WHERE term IS NOT NULL AND title IS NOT NULL
