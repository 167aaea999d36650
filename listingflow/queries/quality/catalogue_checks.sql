-- Uses: clean_listings
SELECT row_id, check_name, source
FROM (
    SELECT row_id, c.source,
        unnest(['price', 'rating', 'source', 'brand', 'url', 'image', 'ram', 'storage']) AS check_name,
        unnest([
            c.price > 0,
            rating BETWEEN 0 AND 5,
            c.source IN ('Noon', 'Amazon', 'Jumia'),
            brand_key IS NOT NULL,
            url LIKE 'http://%' OR url LIKE 'https://%',
            image LIKE 'http://%' OR image LIKE 'https://%',
            regexp_full_match(ram, 'Not Specified|[0-9]+GB'),
            regexp_full_match(storage, 'Not Specified|[0-9]+[GT]B (SSD|HDD)')
        ]) AS passed
    FROM clean_listings c JOIN cheapest_offer USING (row_id)
)
WHERE passed IS NOT TRUE
