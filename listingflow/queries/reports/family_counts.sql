-- Uses: prepare_listings
SELECT spec, family, count(*) AS listings
FROM (
    SELECT unnest(['processor', 'gpu']) AS spec, unnest([p.processor, p.gpu]) AS family,
           unnest([b.processor, b.gpu]) AS detail
    FROM prepare_listings p JOIN backfill_specs b USING (row_id)
)
WHERE detail IS NOT NULL
GROUP BY ALL
