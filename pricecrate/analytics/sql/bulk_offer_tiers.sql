-- One row per bulk offer of a Hyperpure listing.
-- Uses: unit_prices
WITH texts AS (
    SELECT run_id, row_pos, price_per_kg, hyperpure_supersaver_information AS text,
        string_split(nullif(nullif(trim(regexp_replace(text, '[\s\pZ\x0b\x1c-\x1f\x85]+', ' ', 'g')), ''), 'N/A'),
            ' | ') AS pieces
    FROM unit_prices JOIN master_archive USING (run_id, row_pos, site)
    WHERE site = 'Hyperpure'
), offers AS (
    SELECT *, generate_subscripts(pieces, 1)::INTEGER - 1 AS offer_pos, unnest(pieces) AS offer_text FROM texts
), cut AS (
    SELECT *, nullif(strpos(offer_text, '/'), 0) AS slash, substr(offer_text, slash + 1) AS rest,
        nullif(strpos(rest, ' for '), 0) AS word, if(word IS NULL, NULL, left(offer_text, slash - 1)) AS head,
        substr(rest, word + 5) AS tail
    FROM offers
)
SELECT run_id, row_pos, offer_pos, offer_text,
    nullif(TRY_CAST(replace(regexp_extract(head, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0) AS tier_price,
    lower(left(rest, word - 1)) AS unit,
    nullif(TRY_CAST(replace(regexp_extract(tail, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0)
        AS min_quantity,
    if(unit = 'kg', tier_price / nullif(price_per_kg, 0), NULL) AS price_ratio
FROM cut
