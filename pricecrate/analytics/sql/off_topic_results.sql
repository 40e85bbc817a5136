-- Listings whose title lacks a word of their term, per site and term.
-- Uses: price_listings
WITH titles AS (
    SELECT site, term, title, count(*) AS n,
        NOT list_has_all(list_distinct(regexp_extract_all(lower(title), '[\pL\pM]+')),
            list_distinct(regexp_extract_all(lower(term), '[\pL\pM]+'))) AS is_off
    FROM price_listings GROUP BY site, term, title
)
SELECT site, term, sum(n)::BIGINT AS listings, sum(if(is_off, n, 0))::BIGINT AS off_topic,
    off_topic / listings AS off_topic_share, first(title ORDER BY n DESC, title) FILTER (is_off) AS top_off_topic_title
FROM titles GROUP BY site, term
