-- Stretches of observations with one price.
-- Uses: price_observations
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY site, title, pack ORDER BY scraped_at)
        - row_number() OVER (PARTITION BY site, title, pack, price ORDER BY scraped_at) AS stretch
    FROM price_observations
)
SELECT site, title, pack, min(scraped_at) AS valid_from,
    lead(min(scraped_at)) OVER (PARTITION BY site, title, pack ORDER BY min(scraped_at)) AS valid_to,
    price, count(*) AS observations
FROM numbered GROUP BY site, title, pack, price, stretch
