-- Observations whose price differs from the one before.
-- Uses: price_observations
WITH paired AS (
    SELECT site, title, pack, scraped_at AS changed_at, lag(scraped_at) OVER product AS previous_at,
        lag(price) OVER product AS old_price, price AS new_price
    FROM price_observations
    WINDOW product AS (PARTITION BY site, title, pack ORDER BY scraped_at)
)
SELECT *, 100 * (new_price - old_price) / old_price AS change_pct FROM paired WHERE new_price <> old_price
