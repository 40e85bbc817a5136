-- Similar titles of two retailers that were listed under one term.
-- Uses: price_listings, title_similarities
WITH items AS (SELECT site, title, list(DISTINCT term) AS terms FROM price_listings GROUP BY ALL)
SELECT a.site AS site_a, title_a, b.site AS site_b, title_b, shared / united AS similarity
FROM title_similarities JOIN items a ON a.title = title_a JOIN items b ON b.title = title_b
WHERE 5 * shared >= 3 * united AND a.site < b.site AND list_has_any(a.terms, b.terms)
