-- Each run's requests in the order of their visits.
WITH chosen AS (
    SELECT run_id, site, site_rank FROM scrape_runs JOIN sites ON list_contains(selected_sites, site)
), requests AS (
    SELECT run_id, site, site_rank, term_pos, search_term FROM chosen JOIN run_terms USING (run_id)
    WHERE site <> 'Agmarknet' AND search_term IS NOT NULL
    UNION ALL
    SELECT run_id, site, site_rank, -1, NULL FROM chosen WHERE site = 'Agmarknet'
)
SELECT run_id, site, term_pos, search_term,
    row_number() OVER (PARTITION BY run_id ORDER BY site_rank, term_pos) - 1 AS request_pos
FROM requests
