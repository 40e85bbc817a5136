-- Observations at least 10% below the lowest price of the week before them.
-- Uses: price_observations
WITH compared AS (
    SELECT *, min(price) OVER (PARTITION BY site, title, pack ORDER BY epoch_us(scraped_at)
        RANGE BETWEEN 7 * 86400000000 PRECEDING AND 1 PRECEDING) AS week_low
    FROM price_observations
)
FROM compared WHERE price <= 0.9 * week_low
