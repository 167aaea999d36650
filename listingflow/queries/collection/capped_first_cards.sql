-- The first-seen cards among the pages within each crawl's cap.
-- Uses: keyed_cards
SELECT k.*
FROM keyed_cards k LEFT JOIN crawls c USING (crawl_id)
WHERE page_no BETWEEN 1 AND coalesce(nullif(max_pages, 0), 9999)
  AND (card_key IS NOT NULL OR k.source <> 'Amazon')
QUALIFY card_key IS NULL
     OR row_number() OVER (PARTITION BY crawl_id, k.source, card_key ORDER BY page_no, card_pos) = 1
