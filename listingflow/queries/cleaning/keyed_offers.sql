-- Prepared offers with their times, their key parts and whether those make a configuration.
-- Uses: prepare_listings, match_keys
SELECT o.*, scraped_at, stored_at,
    b.normal AS brand_key, p.normal AS processor_key, r.normal AS ram_key, s.normal AS storage_key,
    (brand_key || processor_key || ram_key || storage_key) IS NOT NULL AS comparable,
    if(comparable, [brand_key, processor_key, ram_key, storage_key], [row_id::VARCHAR]) AS contest
FROM prepare_listings o
JOIN raw_listings USING (row_id)
LEFT JOIN match_keys b ON b.text = o.brand
LEFT JOIN match_keys p ON p.text = o.processor
LEFT JOIN match_keys r ON r.text = o.ram
LEFT JOIN match_keys s ON s.text = o.storage
