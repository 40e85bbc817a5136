-- Each product's lowest price at each time.
-- Uses: price_listings
SELECT site, title, pack, scraped_at, min(price) AS price FROM price_listings WHERE price IS NOT NULL GROUP BY ALL
