-- Uses: capped_first_cards
WITH fruitful AS (
    SELECT crawl_id, source, page_no,
           dense_rank() OVER (PARTITION BY crawl_id, source ORDER BY page_no) AS place
    FROM capped_first_cards
    WHERE card_key IS NOT NULL
), stops AS (
    SELECT crawl_id, source, max(page_no) + 1 AS stop FROM fruitful WHERE page_no = place GROUP BY ALL
)
SELECT crawl_id, page_no, card_pos, source, card_key, name, coalesce(stop, 1) AS stop_page
FROM capped_first_cards LEFT JOIN stops USING (crawl_id, source)
WHERE page_no <= coalesce(stop, 1)
