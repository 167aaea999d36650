SELECT crawl_id, source, page_no::INT AS page_no,
       start || if(page_no = 1, '', replace(page_suffix, '{n}', page_no::VARCHAR)) AS url
FROM (
    SELECT crawl_id, source, coalesce(c.base_url, s.base_url) AS start, page_suffix,
           unnest(generate_series(1, coalesce(nullif(max_pages, 0), 9999))) AS page_no
    FROM crawls c JOIN sites s USING (source)
)
