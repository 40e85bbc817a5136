-- Each retailer's lowest price per kilogram for a day and term, and the winner.
-- Uses: unit_prices
SELECT make_timestamp(epoch_us(scraped_at))::DATE AS price_date, term,
    min(price_per_kg) FILTER (site = 'BigBasket') AS bigbasket_per_kg,
    min(price_per_kg) FILTER (site = 'DMart') AS dmart_per_kg,
    min(price_per_kg) FILTER (site = 'Hyperpure') AS hyperpure_per_kg,
    min(price_per_kg) FILTER (site = 'JioMart') AS jiomart_per_kg,
    count(DISTINCT site)::INTEGER AS site_count,
    first(site ORDER BY price_per_kg, site, title) AS best_site,
    first(title ORDER BY price_per_kg, site, title) AS best_title,
    min(price_per_kg) AS best_per_kg
FROM unit_prices
WHERE price_per_kg IS NOT NULL
GROUP BY price_date, term
