-- Retail prices per kilogram against the latest wholesale price of the past week.
-- Uses: unit_prices, market_quotes
WITH market AS (
    SELECT commodity, scraped_at AS moment, avg(modal_price) / 100 AS per_kg
    FROM market_quotes WHERE status = 'ok' GROUP BY ALL
), matched AS (
    SELECT *, epoch_us(scraped_at) - epoch_us(moment) <= 7 * 86400000000 AS fresh
    FROM unit_prices ASOF LEFT JOIN market ON term = commodity AND scraped_at >= moment
)
SELECT run_id, row_pos, site, term, price_per_kg, if(fresh, moment, NULL) AS quoted_at,
    if(fresh, per_kg, NULL) AS market_per_kg, price_per_kg / market_per_kg AS markup
FROM matched WHERE price_per_kg IS NOT NULL
