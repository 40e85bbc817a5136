-- Each menu with the latest page of its search and attempt in the 30 minutes before it.
SELECT m.capture_id AS menu_capture_id, m.run_id, m.site, p.capture_id AS page_capture_id,
    m.delivered_at < p.delivered_at AS menu_first
FROM captures m LEFT JOIN (FROM captures WHERE kind = 'results' AND html IS NOT NULL AND error IS NULL) p
    ON p.run_id = m.run_id AND p.site = m.site AND p.search_term = m.search_term AND p.attempt = m.attempt
    AND epoch_us(p.captured_at) BETWEEN epoch_us(m.captured_at) - 1800000000 AND epoch_us(m.captured_at)
WHERE m.kind = 'options' AND m.site IN ('BigBasket', 'DMart')
QUALIFY row_number() OVER (PARTITION BY m.capture_id ORDER BY p.captured_at DESC, p.capture_id) = 1
