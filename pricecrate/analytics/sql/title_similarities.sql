-- The shared and united product words of all pairs of titles that share any.
-- Uses: price_listings
WITH all_words AS (
    SELECT DISTINCT title, unnest(regexp_extract_all(lower(title), '[\pL\pM]+')) AS word FROM price_listings
), words AS (
    SELECT *, count(*) OVER (PARTITION BY title) AS size
    FROM all_words WHERE word NOT IN ('kg', 'g', 'gm', 'x', 'pc', 'pcs', 'bunch')
)
SELECT a.title AS title_a, b.title AS title_b, count(*) AS shared, a.size + b.size - count(*) AS united
FROM words a JOIN words b USING (word)
GROUP BY a.title, b.title, a.size, b.size
