-- Prices far from their product's median of the quarter.
-- Uses: price_listings
WITH compared AS (
    SELECT *, count(*) OVER quarter AS n, median(price::DECIMAL(18, 3)) OVER quarter AS middle
    FROM price_listings WHERE price IS NOT NULL
    WINDOW quarter AS (PARTITION BY site, title, pack, date_trunc('quarter', make_timestamp(epoch_us(scraped_at))))
)
SELECT run_id, row_pos, site, title, pack, price, middle::DOUBLE AS median_price,
    if(price > middle, 'high', 'low') AS direction
FROM compared WHERE n >= 3 AND (price > 3 * middle OR 3 * price < middle)
