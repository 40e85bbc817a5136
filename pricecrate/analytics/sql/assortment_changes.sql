-- New, kept, returned and gone products per site and month.
-- Uses: price_listings
WITH seen AS (
    SELECT DISTINCT site, title, pack, date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month_start
    FROM price_listings
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY month_start) AS month_no FROM seen
), gaps AS (
    SELECT *, month_no - lag(month_no) OVER (PARTITION BY site, title, pack ORDER BY month_no) AS gap FROM numbered
), months AS (
    SELECT site, month_start, count(*) AS products, count(*) FILTER (gap IS NULL) AS added,
        count(*) FILTER (gap = 1) AS kept, count(*) FILTER (gap > 1) AS returned
    FROM gaps GROUP BY site, month_start
)
SELECT *, lag(products, 1, 0) OVER (PARTITION BY site ORDER BY month_start) - kept AS gone FROM months
