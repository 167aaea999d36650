-- Uses: keyed_cards
WITH finds AS (
    FROM keyed_cards WHERE card_key IS NOT NULL AND page_no >= 1
    QUALIFY row_number() OVER (PARTITION BY crawl_id, source, card_key ORDER BY page_no) = 1
), ranked AS (
    SELECT *, cume_dist() OVER (PARTITION BY source ORDER BY page_no) AS share_so_far FROM finds
)
SELECT source, page_no, count(DISTINCT crawl_id) AS crawls, count(*) AS new_keys, share_so_far
FROM ranked GROUP BY ALL
