-- Uses: keyed_offers
SELECT brand_key, processor_key, ram_key, storage_key, count(*) AS offers,
       count(DISTINCT m.normal) AS models, count(DISTINCT g.normal) AS gpus,
       count(DISTINCT screen_size) AS screens, count(DISTINCT source) AS sources,
       first(row_id ORDER BY price, row_id) AS kept_row_id,
       min(price) AS min_price, max(price) AS max_price
FROM keyed_offers
LEFT JOIN match_keys m ON m.text = model_name
LEFT JOIN match_keys g ON g.text = gpu
WHERE comparable
GROUP BY ALL
HAVING models > 1 OR gpus > 1 OR screens > 1
