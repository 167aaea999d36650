-- Uses: current_offers
WITH lowest AS (
    SELECT brand_key, processor_key, ram_key, storage_key, source, min(price) AS price
    FROM keyed_offers SEMI JOIN current_offers USING (row_id)
    WHERE comparable AND source IN ('Noon', 'Amazon', 'Jumia')
    GROUP BY ALL
)
SELECT brand_key, processor_key, ram_key, storage_key,
       min(price) FILTER (source = 'Noon') AS noon_price,
       min(price) FILTER (source = 'Amazon') AS amazon_price,
       min(price) FILTER (source = 'Jumia') AS jumia_price,
       CASE min(price) WHEN noon_price THEN 'Noon' WHEN amazon_price THEN 'Amazon' ELSE 'Jumia' END
           AS cheapest_source,
       max(price) - min(price) AS saving, saving / max(price) AS saving_share
FROM lowest
GROUP BY brand_key, processor_key, ram_key, storage_key
HAVING count(*) >= 2
