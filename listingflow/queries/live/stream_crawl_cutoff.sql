-- Uses: crawl_cutoff
SELECT crawl_id, source, coalesce(stop, 1) AS stop_page, coalesce(kept, 0) AS kept_cards,
       count(DISTINCT page_no) AS pages_seen,
       count(DISTINCT page_no) FILTER (page_no > coalesce(stop, 1)) AS pages_beyond,
       max(fetched_at) AS last_fetched_at
FROM keyed_cards LEFT JOIN (
    SELECT crawl_id, source, stop_page AS stop, count(*) AS kept FROM crawl_cutoff GROUP BY ALL
) USING (crawl_id, source)
GROUP BY crawl_id, source, stop, kept
