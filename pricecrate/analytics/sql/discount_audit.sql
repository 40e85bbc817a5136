-- Advertised against real discounts.
-- Uses: price_listings
WITH offers AS (
    SELECT run_id, row_pos, site, title, ((list_price - price) * 100)::BIGINT AS saving,
        (list_price * 100)::BIGINT AS whole,
        CASE site WHEN 'BigBasket' THEN bigbasket_discount WHEN 'DMart' THEN dmart_offer ELSE jiomart_offer END AS text,
        nullif(TRY_CAST(replace(regexp_extract(text, '\d+(,\d+)*(\.\d+)?'), ',', '') AS DECIMAL(12, 2)), 0) AS stated
    FROM price_listings JOIN master_archive USING (run_id, row_pos, site)
    WHERE price IS NOT NULL AND list_price IS NOT NULL
)
SELECT run_id, row_pos, site, title,
    CASE WHEN stated IS NULL THEN 'none' WHEN contains(text, '%') THEN 'percent' ELSE 'rupees' END AS offer_kind,
    stated,
    (if(offer_kind = 'percent', sign(saving) * ((abs(saving) * 20000 + whole) // (2 * whole)), saving) * 0.01)
        ::DECIMAL(18, 2) AS actual,
    CASE WHEN stated IS NULL THEN 'unstated' WHEN stated - actual > 1 THEN 'overstated'
        WHEN actual - stated > 1 THEN 'understated' ELSE 'ok' END AS verdict
FROM offers
