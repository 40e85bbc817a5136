-- Nearly equal titles in the whole catalogue.
-- Uses: title_similarities
SELECT title_a, title_b, shared / united AS similarity
FROM title_similarities
WHERE 4 * shared >= 3 * united AND title_a < title_b
