-- Each capture's number of copies, first fault and size.
SELECT capture_id, count(*) AS copies,
    CASE WHEN site NOT IN (SELECT site FROM sites) THEN 'bad_site'
        WHEN kind NOT IN ('results', 'options', 'location') THEN 'bad_kind'
        WHEN attempt < 1 THEN 'bad_attempt'
        WHEN site <> 'Agmarknet' AND kind <> 'location' AND search_term IS NULL THEN 'no_term'
        WHEN kind = 'options' AND least(coalesce(card_pos, -1), coalesce(pack_pos, -1)) < 0 THEN 'bad_position'
        ELSE 'accepted' END AS status,
    strlen(html) AS html_bytes
FROM captures GROUP BY capture_id, site, kind, attempt, search_term, card_pos, pack_pos, html
