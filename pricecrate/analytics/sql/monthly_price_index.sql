-- A chained index of the products priced in two consecutive months.
-- Uses: price_listings
WITH medians AS (
    SELECT site, title, pack, date_trunc('month', make_timestamp(epoch_us(scraped_at)))::DATE AS month_start,
        median(price::DOUBLE) AS middle
    FROM price_listings WHERE price IS NOT NULL GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY site ORDER BY month_start) AS month_no FROM medians
), links AS (
    SELECT a.site, a.month_start, count(b.middle) AS matched, coalesce(geomean(a.middle / b.middle), 1) AS link
    FROM numbered a LEFT JOIN numbered b
        ON a.site = b.site AND a.title = b.title AND a.pack = b.pack AND a.month_no = b.month_no + 1
    GROUP BY a.site, a.month_start
)
SELECT *, 100 * product(link) OVER (PARTITION BY site ORDER BY month_start) AS price_index FROM links
