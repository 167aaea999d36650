-- Uses: keyed_cards
SELECT crawl_id, page_no, card_pos, source, card_key, name, url
FROM keyed_cards
WHERE card_key IS NOT NULL OR source <> 'Amazon'
QUALIFY card_key IS NULL
     OR row_number() OVER (PARTITION BY crawl_id, source, card_key ORDER BY page_no, card_pos) = 1
