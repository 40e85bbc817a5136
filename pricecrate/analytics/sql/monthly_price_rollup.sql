-- Price levels per kilogram with subtotals.
-- Uses: unit_prices
WITH priced AS (
    SELECT date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month_start, term, site, price_per_kg
    FROM unit_prices WHERE price_per_kg IS NOT NULL
)
SELECT (3 - bit_count(grouping(month_start, term, site)))::INTEGER AS depth, month_start, term, site,
    count(*) AS listings, min(price_per_kg) AS min_per_kg, max(price_per_kg) AS max_per_kg,
    avg(price_per_kg) AS mean_per_kg, median(price_per_kg::DOUBLE) AS median_per_kg
FROM priced GROUP BY ROLLUP (month_start, term, site) HAVING count(*) > 0
