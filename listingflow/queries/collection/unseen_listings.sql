-- Uses: keyed_cards
SELECT crawl_id, page_no, card_pos, source, card_key, name, url
FROM keyed_cards k
WHERE NOT EXISTS (FROM seen_keys s WHERE s.source = k.source AND s.card_key = k.card_key)
