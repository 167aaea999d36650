-- Uses: match_keys
SELECT spec, normal AS spelling, count(*) AS listings, count(DISTINCT source) AS sources,
       min(row_id) AS first_row_id
FROM (
    SELECT 'processor' AS spec, text, label, source, row_id
    FROM prepare_listings JOIN processor_labels ON text = processor_detail
    UNION ALL
    SELECT 'gpu', text, label, source, row_id FROM prepare_listings JOIN gpu_labels ON text = gpu_detail
) JOIN match_keys USING (text)
WHERE label IS NULL
GROUP BY ALL
