-- Each product's latest and lowest price.
-- Uses: price_observations
SELECT site, title, pack, arg_max(o.price, scraped_at) AS price, min(o.price) AS lowest_price,
    min(scraped_at) AS first_seen, max(scraped_at) AS last_seen
FROM price_observations o GROUP BY site, title, pack
