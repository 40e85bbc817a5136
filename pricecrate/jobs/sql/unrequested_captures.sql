-- Results pages that no run asked for.
SELECT DISTINCT capture_id, c.run_id, c.site, search_term,
    CASE WHEN r.run_id IS NULL THEN 'unknown_run'
        WHEN s.site IS NULL THEN 'unknown_site'
        WHEN NOT list_contains(selected_sites, c.site) THEN 'site_not_selected'
        WHEN c.site <> 'Agmarknet'
            AND NOT EXISTS (FROM run_terms t WHERE t.run_id = c.run_id AND t.search_term = c.search_term)
            THEN 'term_not_listed'
        WHEN attempt NOT BETWEEN 1 AND max_attempts THEN 'extra_attempt'
        WHEN captured_at > stopped_at THEN 'after_stop' END AS reason
FROM captures c LEFT JOIN scrape_runs r ON r.run_id = c.run_id LEFT JOIN sites s ON s.site = c.site
WHERE kind = 'results' AND reason IS NOT NULL
